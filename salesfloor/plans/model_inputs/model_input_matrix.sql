-- uses: model_rows, target_encodings, cross_fitted_encodings
WITH known AS (
    SELECT *, avg(sales_per_goal_hour) FILTER (data_split = 'train') OVER () AS train_mean,
           bool_or(data_split = 'train') OVER (PARTITION BY day_of_week) AS day_is_seen
    FROM model_rows
)
SELECT m.goal_row, m.report_row, data_split, sales_per_goal_hour,
       if(data_split = 'train', c.enc_sales_associate, coalesce(
           (SELECT encoded_value FROM target_encodings
            WHERE feature = 'sales_associate' AND category IS NOT DISTINCT FROM sales_associate),
           train_mean)) AS enc_sales_associate,
       if(data_split = 'train', c.enc_store_number, coalesce(
           (SELECT encoded_value FROM target_encodings
            WHERE feature = 'store_number' AND category IS NOT DISTINCT FROM store_number),
           train_mean)) AS enc_store_number,
       if(data_split = 'train', c.enc_chnl_desc, coalesce(
           (SELECT encoded_value FROM target_encodings
            WHERE feature = 'chnl_desc' AND category IS NOT DISTINCT FROM chnl_desc),
           train_mean)) AS enc_chnl_desc,
       if(data_split = 'train', c.enc_region_desc, coalesce(
           (SELECT encoded_value FROM target_encodings
            WHERE feature = 'region_desc' AND category IS NOT DISTINCT FROM region_desc),
           train_mean)) AS enc_region_desc,
       if(data_split = 'train', c.enc_tenure_bucket, coalesce(
           (SELECT encoded_value FROM target_encodings
            WHERE feature = 'tenure_bucket' AND category IS NOT DISTINCT FROM tenure_bucket),
           train_mean)) AS enc_tenure_bucket,
       tenure_months_capped, long_tenure_x_log_tenure, log_tenure_capped, hours_since_open,
       store_manager_goal, is_holiday_season::DOUBLE AS is_holiday_season,
       is_weekend::DOUBLE AS is_weekend, is_long_tenure::DOUBLE AS is_long_tenure,
       spgh_2w_smooth, spgh_4w_smooth, spgh_8w_smooth, spgh_16w_smooth, spgh_32w_smooth,
       (day_is_seen AND day_of_week = '0')::DOUBLE AS dow_0,
       (day_is_seen AND day_of_week = '1')::DOUBLE AS dow_1,
       (day_is_seen AND day_of_week = '2')::DOUBLE AS dow_2,
       (day_is_seen AND day_of_week = '3')::DOUBLE AS dow_3,
       (day_is_seen AND day_of_week = '4')::DOUBLE AS dow_4,
       (day_is_seen AND day_of_week = '5')::DOUBLE AS dow_5,
       (day_is_seen AND day_of_week = '6')::DOUBLE AS dow_6
FROM known m
LEFT JOIN cross_fitted_encodings c
    ON c.goal_row = m.goal_row AND c.report_row IS NOT DISTINCT FROM m.report_row
