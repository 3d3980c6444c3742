SELECT txn_date AS business_date, date_trunc('hour', txn_datetime) AS sales_hour,
       store_nbr AS store_number, sales_associate,
       sum(usd_item_net_amt) AS net_sales,
       sum(CASE WHEN sale_credit_code = '1' THEN usd_item_net_amt ELSE 0 END) AS gross_sales
FROM pos_lines
WHERE txn_datetime >= TIMESTAMP '2023-01-01' AND sales_associate < '999900000'
GROUP BY ALL
