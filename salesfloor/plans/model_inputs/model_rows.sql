-- uses: associate_feature_table
SELECT goal_row, report_row, business_date,
       CASE WHEN business_date < DATE '2026-01-01' THEN 'train' ELSE 'test' END AS data_split,
       sales_per_goal_hour::DOUBLE AS sales_per_goal_hour, sales_associate, store_number, chnl_desc,
       region_desc, tenure_bucket, day_of_week::VARCHAR AS day_of_week,
       tenure_months_capped::DOUBLE AS tenure_months_capped, long_tenure_x_log_tenure,
       log_tenure_capped, hours_since_open::DOUBLE AS hours_since_open,
       store_manager_goal::DOUBLE AS store_manager_goal, is_holiday_season = 1 AS is_holiday_season,
       is_weekend = 1 AS is_weekend, is_long_tenure = 1 AS is_long_tenure,
       spgh_2w_smooth, spgh_4w_smooth, spgh_8w_smooth, spgh_16w_smooth, spgh_32w_smooth
FROM associate_feature_table
WHERE goal_hours BETWEEN 4 AND 9 AND store_manager_goal > 0 AND hours_since_open IS NOT NULL
    AND chnl_desc IS NOT NULL
