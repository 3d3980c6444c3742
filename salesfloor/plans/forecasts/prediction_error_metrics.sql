-- uses: gated_baseline_predictions
SELECT data_split, count(*) AS n_rows, avg(sales_per_goal_hour) AS mean_actual,
       avg(predicted) AS mean_predicted, avg(absolute_error) AS mae,
       sqrt(avg(residual * residual)) AS rmse,
       count(*) FILTER (sales_per_goal_hour > 0) AS mape_rows,
       avg(abs(percentage_error)) FILTER (sales_per_goal_hour > 0) AS mape,
       CASE WHEN count(DISTINCT sales_per_goal_hour) > 1
            THEN 1 - rmse * rmse / var_pop(sales_per_goal_hour) END AS r_squared
FROM gated_baseline_predictions
GROUP BY data_split
