-- uses: regression_rows
WITH measures AS (
    SELECT unnest(['sales_per_goal_hour', 'gross_sales', 'goal_hours', 'store_manager_goal',
                   'tenure_months', 'hours_since_open']) AS measure, unnest(range(6)) AS place
), observed AS (
    SELECT unnest([sales_per_goal_hour, gross_sales, goal_hours, store_manager_goal,
                   tenure_months, hours_since_open]) AS x, unnest(range(6)) AS place
    FROM regression_rows
)
SELECT measure, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1_value, quantile_cont(x, 0.5) AS median_value,
       quantile_cont(x, 0.75) AS q3_value, max(x) AS max_value
FROM measures LEFT JOIN observed USING (place)
GROUP BY measure
