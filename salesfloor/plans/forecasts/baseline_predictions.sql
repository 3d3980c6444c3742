-- uses: baseline_scored_rows
SELECT goal_row, report_row, business_date, sales_per_goal_hour, predicted,
       sales_per_goal_hour - predicted AS residual, abs(residual) AS absolute_error,
       100 * residual / nullif(sales_per_goal_hour, 0) AS percentage_error
FROM baseline_scored_rows
