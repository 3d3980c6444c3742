-- uses: readable_shifts
SELECT date_trunc('month', business_date)::DATE AS month_start, count(*) AS n_shifts,
       count(*) - count(starts_at) AS n_unreadable,
       count(*) FILTER (starts_at::TIME = TIME '15:00:00') AS n_default,
       n_default / nullif(count(starts_at), 0) AS default_share
FROM readable_shifts
WHERE business_date IS NOT NULL
GROUP BY 1
