-- uses: exploration_dataset
SELECT business_date, store_number, sales_associate, goal_row, report_row, gross_sales, goal,
       reported_net_sales,
       count(*) OVER (PARTITION BY business_date, store_number, sales_associate) AS n_copies
FROM exploration_dataset
QUALIFY n_copies > 1
