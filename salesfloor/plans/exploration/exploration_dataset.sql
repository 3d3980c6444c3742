-- uses: associate_daily_sales, first_selling_dates, shift_timing, store_master
SELECT s.business_date, s.store_number, s.sales_associate, goal_row, report_row, net_sales,
       gross_sales, store_manager_goal, goals_scheduled_hours, goal,
       net_sales_amount AS reported_net_sales,
       t.* EXCLUDE (shift_row, business_date, store_number, sales_associate),
       chnl_desc, region_desc, district_desc, first_selling_date,
       month(s.business_date)::INT AS month_nbr, dayofweek(s.business_date)::INT AS day_of_week,
       weekofyear(s.business_date)::INT AS week_of_year,
       date_diff('month', first_selling_date, s.business_date)::INT AS tenure_months,
       CASE WHEN goals_scheduled_hours > shift_duration THEN shift_duration
            WHEN goals_scheduled_hours > max_possible_hours THEN max_possible_hours
            ELSE goals_scheduled_hours END::DECIMAL(6, 2) AS goal_hours
FROM associate_daily_sales s
JOIN first_selling_dates f ON f.sales_associate = s.sales_associate
LEFT JOIN associate_goals g ON g.business_date = s.business_date AND g.store_num = s.store_number
    AND g.employee_num = s.sales_associate AND g.business_date >= DATE '2025-11-01'
LEFT JOIN reported_sales r ON r.business_date = s.business_date AND r.store_number = s.store_number
    AND r.employee_num = s.sales_associate
LEFT JOIN shift_timing t ON t.business_date = s.business_date AND t.store_number = s.store_number
    AND t.sales_associate = s.sales_associate AND t.business_date > DATE '2025-11-01'
LEFT JOIN store_master m ON m.store_number = s.store_number
WHERE first_selling_date >= DATE '2020-01-01'
