-- uses: exploration_dataset
SELECT row_number() OVER (ORDER BY goals_scheduled_hours DESC, goal_row, report_row NULLS FIRST)::INT
           AS rank_nbr,
       goal_row, report_row, business_date, store_number, sales_associate, shift_type,
       shift_start_hour, shift_end_hour, open_hour, close_hour, goals_scheduled_hours
FROM exploration_dataset
WHERE goals_scheduled_hours IS NOT NULL
QUALIFY rank_nbr <= 20
