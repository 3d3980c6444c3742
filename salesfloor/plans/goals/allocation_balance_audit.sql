-- uses: blended_goals_by_alpha
SELECT business_date, store_number, count(*) AS n_rows, max(store_manager_goal) AS store_goal,
       count(DISTINCT store_manager_goal) AS store_goal_values, sum(goal) AS assigned_total,
       sum(allocated_goal) AS blended_total,
       sum(store_manager_goal * (of_cell_predicted + of_day_hours) / 2) AS fallback_total,
       sum(store_manager_goal * (of_cell_predicted + of_cell_hours) / 2) AS hour_group_total,
       count(*) - count(allocated_goal) AS unallocated_rows,
       coalesce(store_goal_values = 1 AND abs(blended_total - store_goal) <= 0.005, false)
           AS is_balanced
FROM blended_goals_by_alpha
WHERE alpha_pct = 50 AND store_number IS NOT NULL
GROUP BY business_date, store_number
