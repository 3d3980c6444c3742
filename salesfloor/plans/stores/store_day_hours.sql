SELECT store_num AS store_number, business_date,
       hour(open_time)::INT AS opens, hour(close_time)::INT AS closes
FROM store_hours
WHERE store_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_num, business_date ORDER BY hours_row) = 1
