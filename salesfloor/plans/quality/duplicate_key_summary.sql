-- uses: associate_day_base
WITH keyed (source_name, store, associate, day) AS (
    SELECT 'associate_goals', store_num, employee_num, business_date FROM associate_goals
    UNION ALL SELECT 'reported_sales', store_number, employee_num, business_date FROM reported_sales
    UNION ALL SELECT 'shift_schedule', store_num, employee_num, business_date FROM shift_schedule
    UNION ALL SELECT 'associate_day_base', store_number, sales_associate, business_date
              FROM associate_day_base
    UNION ALL SELECT 'store_hours', store_num, '', business_date FROM store_hours
    UNION ALL SELECT 'store_goals', store_num, '', business_date FROM store_goals
    UNION ALL SELECT 'staff_roster', mst_location_code, '', DATE '2000-01-01' FROM staff_roster
), copies AS (
    SELECT source_name, store IS NOT NULL AND associate IS NOT NULL AND day IS NOT NULL AS complete,
           row_number() OVER (PARTITION BY source_name, store, associate, day) AS copy_nbr
    FROM keyed
)
SELECT source_name, count(copy_nbr) AS n_rows, count(*) FILTER (NOT complete) AS null_key_rows,
       count(*) FILTER (complete AND copy_nbr = 2) AS duplicate_keys,
       count(*) FILTER (complete AND copy_nbr > 1) AS surplus_rows
FROM (SELECT unnest(['associate_goals', 'reported_sales', 'shift_schedule', 'associate_day_base',
                     'store_hours', 'store_goals', 'staff_roster']) AS source_name)
LEFT JOIN copies USING (source_name)
GROUP BY source_name
