-- uses: delivered_lines
WITH layouts (file_name, kind, names) AS (VALUES
    ('Goal&Hours.csv', 'text', ['store_num', 'employee_num']),
    ('Goal&Hours.csv', 'date', ['business_date']),
    ('Goal&Hours.csv', 'money', ['finance_team_goal', 'store_manager_goal', 'goal']),
    ('Goal&Hours.csv', 'hours', ['planned_hours', 'goals_scheduled_hours']),
    ('daily-sales.csv', 'text', ['store_number', 'employee_num']),
    ('daily-sales.csv', 'date', ['business_date']),
    ('daily-sales.csv', 'money', ['net_sales_amount']),
    ('Schedule (raw).csv', 'text',
        ['store_num', 'employee_num', 'shift_start', 'shift_end', 'shift_type', 'modified_date']),
    ('Schedule (raw).csv', 'date', ['business_date']),
    ('Opening Hours.csv', 'text', ['storenum']),
    ('Opening Hours.csv', 'date', ['businessdate']),
    ('Opening Hours.csv', 'time', ['opentime', 'closetime']),
    ('store_goals.csv', 'text', ['store_num']),
    ('store_goals.csv', 'date', ['business_date']),
    ('store_goals.csv', 'money', ['finance_team_goal', 'store_manager_goal']),
    ('2026-roster.CSV', 'text',
        ['mst_location_code', 'emp_id', 'chnl_desc', 'region_desc', 'district_desc']),
    ('2026-roster.CSV', 'date', ['cal_date'])
), places AS (
    SELECT file_id, kind, name, len(fields) AS width,
           list_position(list_transform(fields, lambda f: lower(f)), name) AS place
    FROM delivered_lines
    JOIN (SELECT file_name, kind, unnest(names) AS name FROM layouts) USING (file_name)
    WHERE is_header
), cells AS (
    SELECT *, nullif(fields[place], '') AS cell
    FROM delivered_lines JOIN places USING (file_id)
    WHERE NOT is_header
)
SELECT file_id, line_nbr, folder_name, file_name, arrived_at, line_text,
       map(list(name ORDER BY name), list(cell ORDER BY name)) AS cells,
       max(if(kind = 'date', try_cast(cell AS DATE), NULL)) AS business_date,
       CASE WHEN bool_or(place IS NULL) THEN 'missing_column'
            WHEN bool_or(len(fields) <> width) THEN 'field_count'
            WHEN bool_or(cell IS NOT NULL AND CASE kind
                WHEN 'date' THEN strftime(try_strptime(cell, '%Y-%m-%d'), '%Y-%m-%d') = cell
                WHEN 'time' THEN strftime(try_strptime(cell, '%c'), '%c') = cell
                WHEN 'money' THEN regexp_full_match(cell, '-?0*[0-9]{1,16}(\.[0-9]{1,2})?')
                WHEN 'hours' THEN regexp_full_match(cell, '-?0*[0-9]{1,4}(\.[0-9]{1,2})?')
                ELSE true END IS NOT TRUE) THEN 'bad_value' END AS reason
FROM cells
GROUP BY file_id, line_nbr, folder_name, file_name, arrived_at, line_text
