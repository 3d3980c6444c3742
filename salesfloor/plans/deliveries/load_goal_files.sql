-- uses: checked_lines
SELECT file_id, line_nbr, business_date, cells['store_num'] AS store_number,
       cells['employee_num'] AS sales_associate,
       cells['finance_team_goal']::DECIMAL(18, 2) AS finance_team_goal,
       cells['store_manager_goal']::DECIMAL(18, 2) AS store_manager_goal,
       cells['planned_hours']::DECIMAL(6, 2) AS planned_hours,
       cells['goals_scheduled_hours']::DECIMAL(6, 2) AS goals_scheduled_hours,
       cells['goal']::DECIMAL(18, 2) AS goal
FROM checked_lines
WHERE file_name = 'Goal&Hours.csv' AND reason IS NULL
