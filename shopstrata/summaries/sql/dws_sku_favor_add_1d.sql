-- uses: dwd_favor_add, labelled_skus
SELECT f.dt, sku_id, sku_name, category1_id, category1_name, category2_id, category2_name,
       category3_id, category3_name, tm_id, tm_name, count(*) AS favor_add_count_1d
FROM dwd_favor_add f
LEFT JOIN labelled_skus s ON s.dt = f.dt::DATE AND s.id = f.sku_id
GROUP BY ALL
