SELECT txn_date AS business_date, date_trunc('hour', txn_datetime) AS sales_hour,
       store_nbr AS store_number, sum(usd_item_net_amt) AS net_sales
FROM pos_lines
WHERE store_nbr > '0' AND store_nbr <> 'ECOM'
GROUP BY ALL
