-- uses: associate_day_base, tenure_calendar_features, smoothed_performance
SELECT b.*, a.* EXCLUDE (sales_associate, business_date), s.* EXCLUDE (store_number, business_date),
       m.* EXCLUDE (goal_row, report_row), t.* EXCLUDE (goal_row, report_row)
FROM associate_day_base b
JOIN rolling_store_performance s
    ON s.store_number IS NOT DISTINCT FROM b.store_number AND s.business_date = b.business_date
JOIN rolling_associate_performance a
    ON a.sales_associate = b.sales_associate AND a.business_date = b.business_date
JOIN smoothed_performance m
    ON m.goal_row = b.goal_row AND m.report_row IS NOT DISTINCT FROM b.report_row
JOIN tenure_calendar_features t
    ON t.goal_row = b.goal_row AND t.report_row IS NOT DISTINCT FROM b.report_row
