SELECT sales_associate, min(txn_date) AS first_selling_date,
       CASE WHEN min(txn_date) < DATE '2020-01-01' THEN 1 ELSE 0 END AS is_long_tenure
FROM pos_lines
WHERE sales_associate IS NOT NULL
GROUP BY sales_associate
