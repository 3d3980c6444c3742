-- uses: first_store_goals, store_hourly_sales
WITH compared AS (
    SELECT store_number, count(*) AS compared_days, sum(actual) AS actual_sales,
           sum(finance_team_goal) AS finance_goal, sum(store_manager_goal) AS manager_goal,
           100 * avg(abs(finance_team_goal - actual)::DOUBLE / actual) AS finance_mape,
           100 * avg(abs(store_manager_goal - actual)::DOUBLE / actual) AS manager_mape
    FROM first_store_goals
    JOIN (SELECT store_number, business_date, sum(net_sales) AS actual
          FROM store_hourly_sales GROUP BY ALL) USING (store_number, business_date)
    WHERE actual > 0 AND finance_team_goal > 0 AND store_manager_goal > 0
    GROUP BY store_number
)
SELECT * REPLACE (coalesce(compared_days, 0) AS compared_days)
FROM (SELECT store_number, count(*) AS goal_days,
             count(*) FILTER (store_manager_goal = 0) AS zero_goal_days
      FROM first_store_goals GROUP BY store_number)
LEFT JOIN compared USING (store_number)
