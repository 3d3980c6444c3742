-- uses: associate_feature_table
SELECT unnest(['csv', 'parquet']) AS file_format, goal_row, report_row, business_date, store_number,
       sales_associate, goal, gross_sales, goal_hours, hours_since_open, sales_per_goal_hour,
       chnl_desc, region_desc, district_desc, spgh_8w_smooth
FROM associate_feature_table
WHERE business_date >= DATE '2026-01-01'
