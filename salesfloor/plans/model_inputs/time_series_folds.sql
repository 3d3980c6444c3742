-- uses: ordered_train_rows
SELECT goal_row, report_row, business_date, row_position,
       CASE WHEN n < 4 THEN 0 ELSE greatest(0, 3 - (n - row_position) // (n // 4)) END::INT
           AS validation_fold
FROM ordered_train_rows
