-- uses: regression_rows
WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT r.store_number, r.sales_associate, r.chnl_desc, r.day_of_week, is_weekend,
                 is_holiday_season, seasonal_hire, month_nbr, week_of_year, region_desc, district_desc,
                 year(r.business_date) AS year_nbr
          FROM regression_rows r JOIN exploration_dataset e
              ON r.goal_row = e.goal_row AND r.report_row IS NOT DISTINCT FROM e.report_row)
)
SELECT feature, category, count(*) AS n_rows, count(category) OVER (PARTITION BY feature) AS n_levels
FROM texts UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS(*)))
GROUP BY feature, category
