-- uses: gated_baseline_predictions
SELECT goal_row, report_row, sales_per_goal_hour, predicted, residual,
       residual / nullif(stddev_samp(residual) OVER (), 0) AS standardized_residual,
       sqrt(abs(standardized_residual)) AS scale_location
FROM gated_baseline_predictions
WHERE data_split = 'test'
