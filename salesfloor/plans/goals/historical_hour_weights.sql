-- uses: associate_day_base
WITH per_row AS (
    SELECT business_date, store_number, hours_since_open,
           sum(gross_sales) OVER (PARTITION BY business_date, store_number, hours_since_open)
               AS store_hourly_sales,
           sum(gross_sales) OVER (PARTITION BY business_date, store_number) AS store_daily_sales,
           store_hourly_sales::DOUBLE / nullif(store_daily_sales, 0) AS pct_daily_sales
    FROM associate_day_base
)
SELECT *, historical_pct / nullif(sum(historical_pct) OVER (PARTITION BY business_date, store_number), 0)
              AS hour_weight
FROM (SELECT DISTINCT * FROM per_row)
JOIN (SELECT store_number, hours_since_open, avg(pct_daily_sales) AS historical_pct
      FROM per_row GROUP BY ALL) USING (store_number, hours_since_open)
