-- uses: load_goal_files
WITH versions AS (
    SELECT * RENAME (store_num AS store_number, employee_num AS sales_associate) FROM associate_goals
    UNION ALL BY NAME
    SELECT g.*, arrived_at FROM load_goal_files g JOIN drop_files USING (file_id)
)
SELECT business_date, store_number, sales_associate, finance_team_goal, store_manager_goal,
       planned_hours, goals_scheduled_hours, goal,
       CASE WHEN count(file_id) OVER same_key = 0 THEN 'kept'
            WHEN count(goal_row) OVER same_key = 0 THEN 'inserted' ELSE 'updated' END AS outcome,
       file_id
FROM versions
WHERE business_date IS NOT NULL AND store_number IS NOT NULL AND sales_associate IS NOT NULL
WINDOW same_key AS (PARTITION BY business_date, store_number, sales_associate)
QUALIFY row_number() OVER (same_key
    ORDER BY arrived_at DESC NULLS LAST, file_id DESC, line_nbr DESC, goal_row DESC) = 1
