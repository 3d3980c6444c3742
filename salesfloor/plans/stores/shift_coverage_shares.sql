-- uses: shift_timing, store_hour_curves
SELECT shift_row, business_date, store_number, sales_associate,
       sum(if(open_hour + open_slot <= shift_start_hour, slot_share, 0)) AS share_before,
       sum(if(open_hour + open_slot <= shift_start_hour + shift_duration, slot_share, 0))
           AS share_through,
       share_through - share_before AS coverage_share
FROM shift_timing JOIN store_hour_curves USING (store_number)
WHERE shift_duration IS NOT NULL
GROUP BY shift_row, business_date, store_number, sales_associate
