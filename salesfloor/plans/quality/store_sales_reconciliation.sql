SELECT store_number, business_date, reported_net_sales,
       coalesce(sum(usd_item_net_amt), 0) AS line_net_sales,
       coalesce(sum(usd_item_net_amt) FILTER (coalesce(sales_associate >= '999900000', true)), 0)
           AS house_net_sales,
       count(txn_id) AS n_lines, reported_net_sales - line_net_sales AS sales_diff
FROM (SELECT store_number, business_date, sum(net_sales_amount) AS reported_net_sales
      FROM reported_sales
      WHERE store_number IS NOT NULL AND business_date IS NOT NULL
      GROUP BY ALL)
LEFT JOIN pos_lines ON store_nbr = store_number AND txn_date = business_date
GROUP BY store_number, business_date, reported_net_sales
