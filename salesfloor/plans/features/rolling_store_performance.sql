-- uses: associate_day_base
WITH figures AS (
    SELECT d.store_number, d.business_date, width,
           CASE WHEN sum(goal) = 0 THEN -1 ELSE sum(gross_sales)::DOUBLE / sum(goal) - 1 END AS attain,
           avg(sales_per_goal_hour) AS rate
    FROM (SELECT *, unnest([2, 4, 8, 16, 32]) AS width
          FROM (SELECT DISTINCT store_number, business_date FROM associate_day_base)) d
    LEFT JOIN associate_day_base h ON h.store_number IS NOT DISTINCT FROM d.store_number
        AND h.business_date >= d.business_date - 7 * width AND h.business_date < d.business_date
    GROUP BY ALL
)
SELECT store_number, business_date,
       w[1].attain AS goal_attain_2w_store, w[1].rate AS spgh_2w_store,
       w[2].attain AS goal_attain_4w_store, w[2].rate AS spgh_4w_store,
       w[3].attain AS goal_attain_8w_store, w[3].rate AS spgh_8w_store,
       w[4].attain AS goal_attain_16w_store, w[4].rate AS spgh_16w_store,
       w[5].attain AS goal_attain_32w_store, w[5].rate AS spgh_32w_store
FROM (SELECT store_number, business_date, list(figures ORDER BY width) AS w
      FROM figures GROUP BY ALL)
