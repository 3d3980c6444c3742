-- uses: latest_shifts
WITH parsed AS (
    SELECT *, try_strptime(shift_start, '%Y-%m-%d %H:%M:%S') AS s,
           try_strptime(shift_end, '%Y-%m-%d %H:%M:%S') AS e
    FROM latest_shifts
)
SELECT * EXCLUDE (s, e),
       CASE WHEN strftime(s, '%Y-%m-%d %H:%M:%S') = shift_start THEN s END AS starts_at,
       CASE WHEN strftime(e, '%Y-%m-%d %H:%M:%S') = shift_end THEN e END AS ends_at
FROM parsed
