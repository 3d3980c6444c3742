-- uses: model_rows
SELECT goal_row, report_row, data_split,
       count(*) FILTER (data_split = 'train') OVER (PARTITION BY sales_associate) AS associate_count,
       count(*) FILTER (data_split = 'train') OVER (PARTITION BY store_number) AS store_count
FROM model_rows
