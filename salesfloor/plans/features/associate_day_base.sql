-- uses: goal_sales_match, shift_timing, store_master, first_selling_dates
WITH joined AS (
    SELECT m.*, shift_type, shift_start_hour, shift_end_hour, open_hour, close_hour,
           hours_since_open, shift_duration, max_possible_hours,
           chnl_desc, region_desc, district_desc, first_selling_date, is_long_tenure,
           CASE WHEN goals_scheduled_hours > shift_duration THEN shift_duration
                WHEN goals_scheduled_hours > max_possible_hours THEN max_possible_hours
                ELSE goals_scheduled_hours END::DECIMAL(6, 2) AS goal_hours,
           (gross_sales * 100)::HUGEINT AS cents, (goal_hours * 100)::HUGEINT AS centihours
    FROM goal_sales_match m
    LEFT JOIN shift_timing USING (business_date, store_number, sales_associate)
    LEFT JOIN store_master USING (store_number)
    JOIN first_selling_dates USING (sales_associate)
    WHERE business_date >= first_selling_date
)
SELECT * EXCLUDE (cents, centihours),
       (coalesce(sign(cents) * sign(centihours)
                 * ((200 * abs(cents) + abs(centihours)) // nullif(2 * abs(centihours), 0)), 0)
           ::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS sales_per_goal_hour
FROM joined
