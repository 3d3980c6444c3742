-- uses: train_categories
SELECT feature, category, count(*) AS n_rows, avg(y) AS category_mean, global_mean,
       global_mean + (category_mean - global_mean)
           * coalesce(n_rows * t / nullif(n_rows * t + var_pop(y), 0), 0) AS encoded_value
FROM train_categories
JOIN (SELECT feature, avg(y) AS global_mean, var_pop(y) AS t FROM train_categories GROUP BY feature)
    USING (feature)
GROUP BY feature, category, global_mean, t
