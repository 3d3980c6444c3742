-- uses: associate_day_base
WITH figures AS (
    SELECT d.sales_associate, d.business_date, width,
           CASE WHEN sum(goal) = 0 THEN -1 ELSE sum(gross_sales)::DOUBLE / sum(goal) - 1 END AS attain,
           avg(sales_per_goal_hour) AS rate, sum(goal_hours) AS worked
    FROM (SELECT *, unnest([2, 4, 8, 16, 32]) AS width
          FROM (SELECT DISTINCT sales_associate, business_date FROM associate_day_base)) d
    LEFT JOIN associate_day_base h ON h.sales_associate = d.sales_associate
        AND h.business_date >= d.business_date - 7 * width AND h.business_date < d.business_date
    GROUP BY ALL
)
SELECT sales_associate, business_date,
       w[1].attain AS goal_attain_2w, w[1].rate AS spgh_2w, w[1].worked AS exposure_hours_2w,
       w[2].attain AS goal_attain_4w, w[2].rate AS spgh_4w, w[2].worked AS exposure_hours_4w,
       w[3].attain AS goal_attain_8w, w[3].rate AS spgh_8w, w[3].worked AS exposure_hours_8w,
       w[4].attain AS goal_attain_16w, w[4].rate AS spgh_16w, w[4].worked AS exposure_hours_16w,
       w[5].attain AS goal_attain_32w, w[5].rate AS spgh_32w, w[5].worked AS exposure_hours_32w
FROM (SELECT sales_associate, business_date, list(figures ORDER BY width) AS w
      FROM figures GROUP BY ALL)
