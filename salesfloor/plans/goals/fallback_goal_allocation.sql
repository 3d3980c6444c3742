-- uses: baseline_shares
SELECT goal_row, report_row, business_date, store_number, sales_associate, predicted,
       of_cell_predicted AS pct_of_predicted, of_day_hours AS pct_of_hours,
       (pct_of_predicted + pct_of_hours) / 2 AS pct_blended,
       store_manager_goal * pct_blended AS allocated_goal
FROM baseline_shares
