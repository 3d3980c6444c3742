-- uses: regression_rows
WITH observed AS (
    SELECT unnest(['goal_hours', 'gross_sales', 'sales_per_goal_hour']) AS measure,
           unnest([h, c, sign(c) * ((200 * abs(c) + h) // (2 * h))]) AS cents
    FROM (SELECT (goal_hours * 100)::HUGEINT AS h, (gross_sales * 100)::HUGEINT AS c
          FROM regression_rows)
), bins AS (
    SELECT *, unnest(generate_series(1, 50))::INT AS bin_nbr
    FROM (SELECT measure, min(cents) AS low, max(cents) - min(cents) AS span
          FROM observed GROUP BY measure)
)
SELECT measure, bin_nbr, (50 * low + span * (bin_nbr - 1)) / 5000 AS bin_low,
       (50 * low + span * bin_nbr) / 5000 AS bin_high,
       count(*) FILTER (50 * (cents - low) >= span * (bin_nbr - 1)
                        AND (50 * (cents - low) < span * bin_nbr OR bin_nbr = 50)) AS n_rows
FROM bins JOIN observed USING (measure)
GROUP BY measure, bin_nbr, low, span
