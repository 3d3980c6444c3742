-- uses: model_rows
SELECT *, count(*) OVER () AS n,
       row_number() OVER in_time AS row_position, ntile(3) OVER in_time::INT AS block_nbr
FROM model_rows
WHERE data_split = 'train'
WINDOW in_time AS (
    ORDER BY business_date, store_number, sales_associate, goal_row, report_row NULLS FIRST)
