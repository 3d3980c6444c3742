-- uses: blended_goals_by_alpha
SELECT goal_row, report_row, business_date, store_number, sales_associate, predicted,
       of_cell_predicted AS pct_of_predicted, of_day_hours AS pct_of_hours, pct_blended,
       hour_weight, hourly_store_goal, allocated_goal
FROM blended_goals_by_alpha
WHERE alpha_pct = 50
