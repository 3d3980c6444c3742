-- uses: regression_rows
WITH names AS (
    SELECT unnest(['hours_since_open', 'is_holiday_season', 'is_weekend', 'ln_tenure',
                   'sales_per_goal_hour', 'seasonal_hire', 'store_manager_goal']) AS name,
           unnest(generate_series(1, 7)) AS place
), observed AS (
    SELECT [hours_since_open, is_holiday_season, is_weekend, ln_tenure,
            sales_per_goal_hour, seasonal_hire, store_manager_goal] AS x
    FROM regression_rows
)
SELECT a.name AS column_a, b.name AS column_b, count(x) AS n_rows,
       CASE WHEN count(DISTINCT x[a.place]) > 1 AND count(DISTINCT x[b.place]) > 1
            THEN corr(x[a.place], x[b.place]) END AS correlation
FROM names a JOIN names b ON a.name < b.name LEFT JOIN observed ON true
GROUP BY a.name, b.name
