-- uses: associate_day_base
-- Quartiles of whole cents, and the fences built from them, are exact as doubles.
WITH fenced AS (
    SELECT *, (sales_per_goal_hour * 100)::DOUBLE AS cents,
           (SELECT quantile_cont((sales_per_goal_hour * 100)::DOUBLE, [0.25, 0.5, 0.75])
            FROM associate_day_base) AS q
    FROM associate_day_base
)
SELECT goal_row, report_row, business_date, store_number, sales_associate, goal_hours,
       sales_per_goal_hour, q[1] / 100 AS q1_value, q[2] / 100 AS median_value,
       q[3] / 100 AS q3_value, (q[1] - 1.5 * (q[3] - q[1])) / 100 AS lower_fence,
       (q[3] + 1.5 * (q[3] - q[1])) / 100 AS upper_fence
FROM fenced
WHERE cents NOT BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1])
