-- uses: store_hourly_sales, store_usual_hours, store_master
SELECT business_date, sales_hour, store_number, hour(sales_hour)::INT AS hour_of_day,
       month(business_date)::INT AS month_nbr, dayofweek(business_date)::INT AS day_of_week,
       weekofyear(business_date)::INT AS week_of_year, net_sales,
       net_sales::DOUBLE / nullif(sum(net_sales) OVER (PARTITION BY store_number, business_date), 0)
           AS pct_daily_sales,
       CASE WHEN hour_of_day - open_hour + 1 <= 1 THEN 1
            WHEN hour_of_day + 1 >= close_hour THEN close_hour - open_hour
            ELSE hour_of_day - open_hour + 1 END AS open_slot,
       chnl_desc
FROM store_hourly_sales
JOIN store_usual_hours USING (store_number)
JOIN store_master USING (store_number)
WHERE business_date > DATE '2023-01-01'
