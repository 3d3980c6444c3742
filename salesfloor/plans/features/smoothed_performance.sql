-- uses: associate_day_base, rolling_associate_performance, rolling_store_performance
SELECT goal_row, report_row,
       if(exposure_hours_2w = -40, 0, exposure_hours_2w::DOUBLE / (exposure_hours_2w + 40))
           AS weight_2w,
       CASE WHEN spgh_2w IS NULL THEN spgh_2w_store
            WHEN spgh_2w_store IS NULL THEN spgh_2w
            ELSE weight_2w * spgh_2w + (1 - weight_2w) * spgh_2w_store
       END AS spgh_2w_smooth,
       CASE WHEN goal_attain_2w IS NULL THEN goal_attain_2w_store
            WHEN goal_attain_2w_store IS NULL THEN goal_attain_2w
            ELSE weight_2w * goal_attain_2w + (1 - weight_2w) * goal_attain_2w_store
       END AS goal_attain_2w_smooth,
       if(exposure_hours_4w = -40, 0, exposure_hours_4w::DOUBLE / (exposure_hours_4w + 40))
           AS weight_4w,
       CASE WHEN spgh_4w IS NULL THEN spgh_4w_store
            WHEN spgh_4w_store IS NULL THEN spgh_4w
            ELSE weight_4w * spgh_4w + (1 - weight_4w) * spgh_4w_store
       END AS spgh_4w_smooth,
       CASE WHEN goal_attain_4w IS NULL THEN goal_attain_4w_store
            WHEN goal_attain_4w_store IS NULL THEN goal_attain_4w
            ELSE weight_4w * goal_attain_4w + (1 - weight_4w) * goal_attain_4w_store
       END AS goal_attain_4w_smooth,
       if(exposure_hours_8w = -40, 0, exposure_hours_8w::DOUBLE / (exposure_hours_8w + 40))
           AS weight_8w,
       CASE WHEN spgh_8w IS NULL THEN spgh_8w_store
            WHEN spgh_8w_store IS NULL THEN spgh_8w
            ELSE weight_8w * spgh_8w + (1 - weight_8w) * spgh_8w_store
       END AS spgh_8w_smooth,
       CASE WHEN goal_attain_8w IS NULL THEN goal_attain_8w_store
            WHEN goal_attain_8w_store IS NULL THEN goal_attain_8w
            ELSE weight_8w * goal_attain_8w + (1 - weight_8w) * goal_attain_8w_store
       END AS goal_attain_8w_smooth,
       if(exposure_hours_16w = -40, 0, exposure_hours_16w::DOUBLE / (exposure_hours_16w + 40))
           AS weight_16w,
       CASE WHEN spgh_16w IS NULL THEN spgh_16w_store
            WHEN spgh_16w_store IS NULL THEN spgh_16w
            ELSE weight_16w * spgh_16w + (1 - weight_16w) * spgh_16w_store
       END AS spgh_16w_smooth,
       CASE WHEN goal_attain_16w IS NULL THEN goal_attain_16w_store
            WHEN goal_attain_16w_store IS NULL THEN goal_attain_16w
            ELSE weight_16w * goal_attain_16w + (1 - weight_16w) * goal_attain_16w_store
       END AS goal_attain_16w_smooth,
       if(exposure_hours_32w = -40, 0, exposure_hours_32w::DOUBLE / (exposure_hours_32w + 40))
           AS weight_32w,
       CASE WHEN spgh_32w IS NULL THEN spgh_32w_store
            WHEN spgh_32w_store IS NULL THEN spgh_32w
            ELSE weight_32w * spgh_32w + (1 - weight_32w) * spgh_32w_store
       END AS spgh_32w_smooth,
       CASE WHEN goal_attain_32w IS NULL THEN goal_attain_32w_store
            WHEN goal_attain_32w_store IS NULL THEN goal_attain_32w
            ELSE weight_32w * goal_attain_32w + (1 - weight_32w) * goal_attain_32w_store
       END AS goal_attain_32w_smooth
FROM associate_day_base b
JOIN rolling_associate_performance USING (sales_associate, business_date)
JOIN rolling_store_performance s
    ON s.store_number IS NOT DISTINCT FROM b.store_number AND s.business_date = b.business_date
