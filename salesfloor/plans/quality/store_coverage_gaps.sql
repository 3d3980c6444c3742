WITH stores AS (
    SELECT DISTINCT mst_location_code AS store_number FROM staff_roster
    WHERE mst_location_code IS NOT NULL
), calendar AS (
    SELECT store_number,
           DATE '2025-11-01' + unnest(generate_series(
               0, (SELECT max(txn_date) FROM pos_lines) - DATE '2025-11-01'))::INT AS day
    FROM stores
), marked AS (
    SELECT store_number, day, store_nbr IS NOT NULL AS sold,
           count(store_nbr) OVER (PARTITION BY store_number ORDER BY day) AS run
    FROM calendar
    LEFT JOIN (SELECT DISTINCT store_nbr, txn_date FROM pos_lines)
        ON store_nbr = store_number AND txn_date = day
), longest AS (
    SELECT store_number, count(*) AS gap, min(day) AS gap_start
    FROM marked
    WHERE NOT sold
    GROUP BY store_number, run
    QUALIFY row_number() OVER (PARTITION BY store_number ORDER BY gap DESC, gap_start) = 1
)
SELECT s.store_number, count(*) FILTER (sold)::INT AS selling_days,
       count(*) FILTER (NOT sold)::INT AS missing_days, coalesce(gap, 0)::INT AS longest_gap,
       gap_start,
       (SELECT min(business_date) FROM associate_goals
        WHERE store_num = s.store_number AND goal > 0) AS first_goal_date
FROM stores s LEFT JOIN marked USING (store_number) LEFT JOIN longest USING (store_number)
GROUP BY s.store_number, gap, gap_start
