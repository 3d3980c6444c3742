SELECT shift_row, business_date, store_num AS store_number, employee_num AS sales_associate,
       shift_start, shift_end, shift_type, modified_date
FROM shift_schedule
QUALIFY row_number() OVER (PARTITION BY store_num, business_date, employee_num
                           ORDER BY modified_date DESC NULLS LAST, shift_row) = 1
