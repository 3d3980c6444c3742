-- uses: exploration_dataset
-- A value lies below the interpolated quantile exactly if it lies below the next value up.
WITH cutoff AS (
    SELECT gross_sales
    FROM exploration_dataset
    WHERE gross_sales IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY gross_sales) - 1 = ceil(0.99999 * (count(*) OVER () - 1))
)
SELECT goal_row, report_row, business_date, store_number, sales_associate, chnl_desc, gross_sales,
       goal, store_manager_goal, goal_hours, hours_since_open, day_of_week, tenure_months,
       gross_sales::DOUBLE / goal_hours AS sales_per_goal_hour,
       ln(CASE WHEN tenure_months > -1 THEN tenure_months + 1 END) AS ln_tenure,
       ln(CASE WHEN gross_sales > -1 THEN gross_sales + 1 END) AS ln_sales,
       (day_of_week IN (0, 5, 6))::INT AS is_weekend, (month_nbr >= 11)::INT AS is_holiday_season,
       (month(first_selling_date) >= 11)::INT AS seasonal_hire
FROM exploration_dataset
WHERE gross_sales < (FROM cutoff) AND goal_hours BETWEEN 4 AND 9 AND store_manager_goal > 0
    AND hours_since_open IS NOT NULL
