-- uses: sales_differences
SELECT business_date, count(*) AS n_pairs, count(*) FILTER (difference <> 0) AS n_different,
       sum(difference) AS total_diff, avg(difference) AS mean_diff,
       stddev_samp(difference) AS stddev_diff,
       mean_diff - 1.96 * stddev_diff / sqrt(n_pairs) AS ci_low,
       mean_diff + 1.96 * stddev_diff / sqrt(n_pairs) AS ci_high
FROM sales_differences
GROUP BY business_date
