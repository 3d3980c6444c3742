-- uses: associate_day_base
SELECT goal_row, report_row, year(business_date)::INT AS year_nbr,
       month(business_date)::INT AS month_nbr, dayofweek(business_date)::INT AS day_of_week,
       weekofyear(business_date)::INT AS week_of_year,
       (isodow(business_date) >= 5)::INT AS is_weekend,
       (month(business_date) >= 11)::INT AS is_holiday_season,
       (month(first_selling_date) >= 11)::INT AS seasonal_hire,
       date_diff('month', first_selling_date, business_date)::INT AS tenure_months,
       log10(tenure_months + 1) AS log_tenure,
       least(tenure_months, 24) AS tenure_months_capped,
       log10(tenure_months_capped + 1) AS log_tenure_capped,
       is_long_tenure * log_tenure AS long_tenure_x_log_tenure,
       CASE WHEN tenure_months <= 1 THEN '0_30d' WHEN tenure_months <= 3 THEN '31_90d'
            WHEN tenure_months <= 6 THEN '91_180d' ELSE '180d_plus' END AS tenure_bucket
FROM associate_day_base
