-- uses: associate_day_base
SELECT goal_row, report_row, business_date, store_number, sales_associate, goals_scheduled_hours,
       goal_hours,
       CASE WHEN hours_since_open > max_possible_hours THEN 0
            ELSE max_possible_hours - hours_since_open END AS remaining_hours,
       coalesce(goals_scheduled_hours > shift_duration, false) AS exceeds_shift,
       coalesce(goals_scheduled_hours > max_possible_hours, false) AS exceeds_store_day,
       coalesce(goals_scheduled_hours > remaining_hours, false) AS exceeds_remaining
FROM associate_day_base
WHERE exceeds_shift OR exceeds_store_day OR exceeds_remaining
