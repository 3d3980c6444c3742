-- uses: store_day_hours, store_usual_hours
SELECT d.store_number,
       (SELECT count(*) FROM store_hours WHERE store_num = d.store_number) AS n_rows,
       count(*) AS n_days, min(business_date) AS first_date, max(business_date) AS last_date,
       count(*) FILTER (opens * closes IS NULL) AS null_days,
       count(*) FILTER (opens * closes = 0) AS midnight_days,
       count(*) FILTER (opens * closes > 0 AND (opens <> open_hour OR closes <> close_hour))
           AS unusual_days,
       count(*) FILTER (opens = open_hour AND closes = close_hour) AS usual_days
FROM store_day_hours d JOIN store_usual_hours USING (store_number)
GROUP BY d.store_number
