SELECT store_num AS store_number, business_date, finance_team_goal, store_manager_goal
FROM store_goals
WHERE store_num IS NOT NULL AND business_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_num, business_date ORDER BY store_goal_row) = 1
