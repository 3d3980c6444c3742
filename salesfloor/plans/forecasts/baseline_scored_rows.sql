-- uses: associate_feature_table
SELECT *, coalesce(spgh_8w_smooth, goal::DOUBLE / goals_scheduled_hours, 0) AS predicted
FROM associate_feature_table
