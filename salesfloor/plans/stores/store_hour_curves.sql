-- uses: hourly_share_table, store_usual_hours
WITH sold AS (
    SELECT store_number, open_slot, sum(pct_daily_sales) AS part
    FROM hourly_share_table
    WHERE pct_daily_sales IS NOT NULL AND open_slot IS NOT NULL
    GROUP BY ALL
), slots AS (
    SELECT store_number, close_hour - open_hour AS usual_hours,
           unnest(generate_series(1, close_hour - open_hour))::INT AS open_slot
    FROM store_usual_hours
), shares AS (
    SELECT store_number, open_slot, usual_hours,
           coalesce(part, 0) / nullif(sum(part) OVER (PARTITION BY store_number), 0) AS slot_share
    FROM slots LEFT JOIN sold USING (store_number, open_slot)
)
SELECT *, sum(slot_share) OVER (PARTITION BY store_number ORDER BY open_slot) AS cumulative_share
FROM shares
WHERE slot_share IS NOT NULL
