-- uses: readable_shifts, store_usual_hours
SELECT shift_row, business_date, store_number, sales_associate, shift_type,
       hour(starts_at)::INT AS shift_start_hour, hour(ends_at)::INT AS shift_end_hour,
       open_hour, close_hour,
       CASE WHEN shift_start_hour > open_hour THEN shift_start_hour - open_hour ELSE 0 END
           AS hours_since_open,
       shift_end_hour - shift_start_hour
           + CASE WHEN shift_end_hour < shift_start_hour THEN 24 ELSE 0 END AS shift_duration,
       close_hour - open_hour AS max_possible_hours,
       CASE WHEN hours_since_open <= 3 THEN 'Morning' WHEN hours_since_open <= 6 THEN 'Midday'
            WHEN hours_since_open <= 9 THEN 'Evening' ELSE 'Closing' END AS time_of_day
FROM readable_shifts LEFT JOIN store_usual_hours USING (store_number)
WHERE business_date >= DATE '2025-11-01'
