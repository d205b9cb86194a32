-- uses: order_lines, labelled_skus
SELECT * EXCLUDE (ordered_sku) FROM (
    SELECT date_id AS dt, user_id, s.id AS sku_id, l.sku_id AS ordered_sku, sku_name,
           category1_id, category1_name, category2_id, category2_name, category3_id, category3_name,
           tm_id, tm_name, count(*) AS order_count_1d, sum(sku_num)::BIGINT AS order_num_1d,
           sum(split_original_amount)::DECIMAL(16,2) AS order_original_amount_1d,
           sum(split_activity_amount)::DECIMAL(16,2) AS activity_reduce_amount_1d,
           sum(split_coupon_amount)::DECIMAL(16,2) AS coupon_reduce_amount_1d,
           sum(split_total_amount)::DECIMAL(16,2) AS order_total_amount_1d
    FROM order_lines l
    LEFT JOIN labelled_skus s ON s.dt = date_id::DATE AND s.id = l.sku_id
    WHERE date_id IS NOT NULL
    GROUP BY ALL
)
