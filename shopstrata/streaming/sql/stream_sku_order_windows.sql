-- uses: distinct_inserts, labelled_skus
SELECT window_start, sku_id, s.sku_name, s.spu_id, spu_name, s.tm_id, tm_name, category1_id,
       category1_name, category2_id, category2_name, s.category3_id, category3_name,
       count(*) AS line_count, coalesce(sum(sku_num), 0)::BIGINT AS order_num,
       coalesce(sum(sku_num * order_price), 0)::DECIMAL(16,2) AS original_amount,
       coalesce(sum(split_activity_amount), 0)::DECIMAL(16,2) AS activity_amount,
       coalesce(sum(split_coupon_amount), 0)::DECIMAL(16,2) AS coupon_amount,
       coalesce(sum(split_total_amount), 0)::DECIMAL(16,2) AS total_amount
FROM distinct_inserts l
LEFT JOIN labelled_skus s ON s.dt = DATE '2026-06-20' AND s.id = l.sku_id
LEFT JOIN spu_info f ON f.dt = s.dt AND f.id = s.spu_id
WHERE feed = 'order_detail'
GROUP BY ALL
