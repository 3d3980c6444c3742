-- uses: baseline_scored_rows
SELECT goal_row, report_row, business_date, store_number, sales_associate, predicted,
       hours_since_open, store_manager_goal, goal, gross_sales,
       store_number IS NOT NULL AND hours_since_open IS NOT NULL AS in_cell,
       if(in_cell, predicted / nullif(sum(predicted) OVER cell, 0), NULL) AS of_cell_predicted,
       if(in_cell, goal_hours::DOUBLE / nullif(sum(goal_hours) OVER cell, 0), NULL) AS of_cell_hours,
       if(store_number IS NULL, NULL, goal_hours::DOUBLE / nullif(sum(goal_hours) OVER store_day, 0))
           AS of_day_hours
FROM baseline_scored_rows
WINDOW store_day AS (PARTITION BY business_date, store_number),
       cell AS (PARTITION BY business_date, store_number, hours_since_open)
