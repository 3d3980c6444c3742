-- uses: baseline_predictions, model_rows
SELECT p.*, data_split
FROM baseline_predictions p
JOIN model_rows m ON m.goal_row = p.goal_row AND m.report_row IS NOT DISTINCT FROM p.report_row
