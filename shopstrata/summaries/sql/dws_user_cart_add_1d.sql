-- uses: dwd_cart_add
SELECT date_id AS dt, user_id, count(*) AS cart_add_count_1d,
       sum(sku_num)::BIGINT AS cart_add_num_1d
FROM dwd_cart_add
WHERE date_id IS NOT NULL
GROUP BY ALL
