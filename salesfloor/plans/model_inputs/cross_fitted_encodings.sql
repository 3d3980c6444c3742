-- uses: train_categories
WITH seen AS (
    SELECT feature, category, y, unnest(list_filter([1, 2, 3], lambda b: b <> block_nbr)) AS seen_by
    FROM train_categories
), overall AS (
    SELECT seen_by, avg(y) AS global_mean, var_pop(y) AS t FROM seen GROUP BY ALL
), own AS (
    SELECT seen_by, feature, category, count(*) AS n, avg(y) AS own_mean, var_pop(y) AS s
    FROM seen GROUP BY ALL
), encoded AS (
    SELECT r.*, global_mean + coalesce((own_mean - global_mean) * n * t / nullif(n * t + s, 0), 0)
                    AS level
    FROM train_categories r
    LEFT JOIN overall ON overall.seen_by = block_nbr
    LEFT JOIN own ON own.seen_by = block_nbr AND own.feature = r.feature
        AND own.category IS NOT DISTINCT FROM r.category
)
SELECT goal_row, report_row, block_nbr,
       max(level) FILTER (feature = 'sales_associate') AS enc_sales_associate,
       max(level) FILTER (feature = 'store_number') AS enc_store_number,
       max(level) FILTER (feature = 'chnl_desc') AS enc_chnl_desc,
       max(level) FILTER (feature = 'region_desc') AS enc_region_desc,
       max(level) FILTER (feature = 'tenure_bucket') AS enc_tenure_bucket
FROM encoded
GROUP BY ALL
