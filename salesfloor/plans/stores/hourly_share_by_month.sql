-- uses: hourly_share_table
SELECT store_number, month_nbr, hour_of_day, avg(pct_daily_sales) AS avg_pct_daily_sales,
       avg(net_sales) AS avg_net_sales, avg(open_slot) AS avg_open_slot
FROM hourly_share_table
GROUP BY ALL
