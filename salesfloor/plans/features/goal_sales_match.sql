-- uses: associate_daily_sales
SELECT goal_row, report_row, g.business_date, g.store_num AS store_number,
       g.employee_num AS sales_associate, finance_team_goal, store_manager_goal, planned_hours,
       goals_scheduled_hours, goal, coalesce(net_sales, 0) AS net_sales,
       coalesce(gross_sales, 0) AS gross_sales, net_sales_amount AS reported_net_sales
FROM associate_goals g
LEFT JOIN associate_daily_sales s ON s.business_date = g.business_date
    AND s.store_number = g.store_num AND s.sales_associate = g.employee_num
LEFT JOIN reported_sales r ON r.business_date = g.business_date
    AND r.store_number = g.store_num AND r.employee_num = g.employee_num
WHERE g.business_date >= DATE '2025-11-01' AND goals_scheduled_hours > 0
