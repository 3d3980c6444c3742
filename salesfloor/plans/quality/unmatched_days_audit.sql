-- uses: associate_daily_sales
SELECT store_number, sales_associate,
       count(s) AS sales_days, count(g) AS goal_days, count(r) AS reported_days,
       count(s) FILTER (g IS NULL) AS sales_without_goal,
       count(g) FILTER (s IS NULL) AS goal_without_sales,
       count(s) FILTER (r IS NULL) AS sales_without_report,
       count(r) FILTER (s IS NULL) AS report_without_sales
FROM (SELECT business_date, store_number, sales_associate, 1 AS s FROM associate_daily_sales)
FULL JOIN (SELECT DISTINCT business_date, store_num AS store_number,
                  employee_num AS sales_associate, 1 AS g FROM associate_goals)
    USING (business_date, store_number, sales_associate)
FULL JOIN (SELECT DISTINCT business_date, store_number, employee_num AS sales_associate, 1 AS r
           FROM reported_sales)
    USING (business_date, store_number, sales_associate)
WHERE business_date >= DATE '2025-11-01' AND store_number IS NOT NULL AND sales_associate IS NOT NULL
GROUP BY 1, 2
