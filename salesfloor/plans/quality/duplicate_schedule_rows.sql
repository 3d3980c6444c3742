-- uses: latest_shifts
SELECT shift_row, business_date, store_num AS store_number, employee_num AS sales_associate,
       shift_start, shift_end, shift_type, modified_date, count(*) OVER same_shift AS n_copies,
       count(DISTINCT [shift_start, shift_end, shift_type]) OVER same_shift AS n_variants,
       shift_row IN (SELECT shift_row FROM latest_shifts) AS is_kept
FROM shift_schedule
WINDOW same_shift AS (PARTITION BY store_num, business_date, employee_num)
QUALIFY n_copies > 1
