-- uses: associate_day_base
SELECT goal_row, report_row,
       round(sin(2 * pi() * dayofweek(business_date) / 7), 9) AS dow_sin,
       round(cos(2 * pi() * dayofweek(business_date) / 7), 9) AS dow_cos,
       round(sin(2 * pi() * month(business_date) / 12), 9) AS month_sin,
       round(cos(2 * pi() * month(business_date) / 12), 9) AS month_cos,
       round(sin(2 * pi() * weekofyear(business_date) / 52), 9) AS week_sin,
       round(cos(2 * pi() * weekofyear(business_date) / 52), 9) AS week_cos,
       (business_date - first_selling_date)::INT AS tenure_days,
       tenure_days / 30 AS tenure_30day_months, ln(1 + tenure_days) AS ln_tenure_days
FROM associate_day_base
