-- uses: ordered_train_rows
SELECT goal_row, report_row, block_nbr, sales_per_goal_hour AS y,
       unnest(['sales_associate', 'store_number', 'chnl_desc', 'region_desc', 'tenure_bucket'])
           AS feature,
       unnest([sales_associate, store_number, chnl_desc, region_desc, tenure_bucket]) AS category
FROM ordered_train_rows
