-- uses: checked_lines
SELECT file_id, line_nbr, business_date, cells['store_num'] AS store_number,
       cells['employee_num'] AS sales_associate, cells['shift_start'] AS shift_start,
       cells['shift_end'] AS shift_end, cells['shift_type'] AS shift_type,
       cells['modified_date'] AS modified_date
FROM checked_lines
WHERE file_name = 'Schedule (raw).csv' AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY business_date, store_number, sales_associate
                           ORDER BY modified_date DESC NULLS LAST, file_id, line_nbr) = 1
