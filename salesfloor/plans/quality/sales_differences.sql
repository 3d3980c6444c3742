-- uses: associate_daily_sales
SELECT r.business_date, net_sales_amount - net_sales AS difference
FROM reported_sales r
JOIN associate_daily_sales s ON s.business_date = r.business_date
    AND s.store_number = r.store_number AND s.sales_associate = r.employee_num
WHERE net_sales_amount IS NOT NULL AND net_sales IS NOT NULL
