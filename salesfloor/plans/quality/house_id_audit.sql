SELECT sales_associate, count(*) AS n_lines, sum(usd_item_net_amt) AS net_sales,
       min(txn_date) AS first_date, max(txn_date) AS last_date,
       count(DISTINCT store_nbr) AS n_stores,
       EXISTS (FROM shift_schedule WHERE employee_num = sales_associate) AS is_scheduled
FROM pos_lines
WHERE sales_associate IS NULL OR sales_associate >= '999900000'
GROUP BY sales_associate
