-- uses: associate_day_base, target_encodings
WITH levels AS (
    SELECT sales_associate,
           coalesce(encoded_value, (SELECT max(global_mean) FROM target_encodings)) AS encoded_value
    FROM associate_day_base
    LEFT JOIN target_encodings ON feature = 'sales_associate' AND category = sales_associate
), associates AS (
    SELECT sales_associate, encoded_value, count(*) AS n_rows,
           (SELECT quantile_cont(encoded_value, [0.25, 0.75]) FROM levels) AS q
    FROM levels
    GROUP BY sales_associate, encoded_value
)
SELECT * EXCLUDE (q), q[1] - 1.5 * (q[2] - q[1]) AS lower_fence,
       q[2] + 1.5 * (q[2] - q[1]) AS upper_fence, encoded_value > 2000 AS above_2000
FROM associates
WHERE encoded_value < lower_fence OR encoded_value > upper_fence OR above_2000
