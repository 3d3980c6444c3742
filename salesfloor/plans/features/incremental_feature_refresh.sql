-- uses: associate_feature_table
WITH early AS (
    SELECT * FROM pos_lines WHERE loaded_at < TIMESTAMP '2026-06-01'
), early_sales AS (
    SELECT txn_date AS business_date, store_nbr AS store_number, sales_associate,
           sum(usd_item_net_amt) AS early_gross
    FROM early
    WHERE txn_datetime >= TIMESTAMP '2023-01-01' AND sales_associate < '999900000'
        AND sale_credit_code = '1'
    GROUP BY ALL
), early_starts AS (
    SELECT sales_associate, min(txn_date) AS early_start FROM early GROUP BY ALL
)
SELECT goal_row, report_row, business_date, store_number, sales_associate,
       CASE WHEN business_date >= early_start THEN coalesce(early_gross, 0) END
           AS previous_gross_sales,
       gross_sales, net_sales, first_selling_date, tenure_months, sales_per_goal_hour,
       spgh_2w_smooth, spgh_4w_smooth, spgh_8w_smooth, spgh_16w_smooth, spgh_32w_smooth
FROM associate_feature_table
LEFT JOIN early_sales USING (business_date, store_number, sales_associate)
LEFT JOIN early_starts USING (sales_associate)
