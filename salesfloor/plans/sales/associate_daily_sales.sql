-- uses: associate_hourly_sales
SELECT business_date, store_number, sales_associate,
       sum(net_sales) AS net_sales, sum(gross_sales) AS gross_sales
FROM associate_hourly_sales
GROUP BY ALL
