-- uses: baseline_shares, historical_hour_weights
WITH raw AS (
    SELECT *, alpha_pct / 100 * of_cell_predicted + (1 - alpha_pct / 100) * of_day_hours AS raw_blend
    FROM (SELECT *, unnest([0, 25, 50, 75, 100]) AS alpha_pct FROM baseline_shares)
)
SELECT raw.*, hour_weight, store_manager_goal * hour_weight AS hourly_store_goal,
       -- Blends that cancel exactly leave rounding noise, which is no divisor.
       if(abs(sum(raw_blend) OVER cell) < 1e-13, NULL, raw_blend / sum(raw_blend) OVER cell) AS pct_blended,
       hourly_store_goal * pct_blended AS allocated_goal
FROM raw LEFT JOIN historical_hour_weights USING (business_date, store_number, hours_since_open)
WINDOW cell AS (PARTITION BY alpha_pct, business_date, store_number, hours_since_open)
