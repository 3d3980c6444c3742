-- uses: first_store_goals, store_day_hours, store_usual_hours, redistributed_hour_curves
WITH open_days AS (
    SELECT store_number, business_date, store_manager_goal,
           CASE WHEN closes > opens THEN opens ELSE open_hour END AS first_hour,
           CASE WHEN closes > opens THEN closes - opens ELSE close_hour - open_hour END AS day_hours
    FROM first_store_goals
    LEFT JOIN store_day_hours USING (store_number, business_date)
    JOIN store_usual_hours USING (store_number)
)
SELECT store_number, business_date, open_slot, day_hours, first_hour + open_slot - 1 AS hour_of_day,
       slot_share, store_manager_goal * slot_share AS hourly_goal
FROM open_days JOIN redistributed_hour_curves USING (store_number, day_hours)
