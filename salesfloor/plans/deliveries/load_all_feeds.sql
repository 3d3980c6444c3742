-- uses: checked_lines
WITH feeds AS (
    SELECT unnest(['Goal&Hours.csv', 'daily-sales.csv', 'Schedule (raw).csv', 'Opening Hours.csv',
                   'store_goals.csv', '2026-roster.CSV']) AS file_name
), good AS (
    SELECT file_name, count(*) AS good_lines,
           count(DISTINCT CASE file_name
               WHEN 'Schedule (raw).csv'
                   THEN [cells['store_num'], cells['employee_num'], cells['business_date']]
               WHEN 'Opening Hours.csv' THEN [cells['storenum'], cells['businessdate']]
               WHEN '2026-roster.CSV' THEN [cells['mst_location_code']]
               ELSE [file_id::VARCHAR, line_nbr::VARCHAR] END) AS kept_rows,
           min(business_date) AS first_date, max(business_date) AS last_date
    FROM checked_lines
    WHERE reason IS NULL
    GROUP BY file_name
)
SELECT f.file_name, (SELECT count(*) FROM drop_files d WHERE d.file_name = f.file_name) AS n_files,
       coalesce(good_lines, 0) AS good_lines,
       (SELECT count(reason) FROM checked_lines c WHERE c.file_name = f.file_name) AS bad_lines,
       coalesce(kept_rows, 0) AS kept_rows, first_date, last_date
FROM feeds f LEFT JOIN good USING (file_name)
