-- uses: stream_sku_order_windows, stream_live_dimension_lookup
WITH last_lines AS (
    SELECT DISTINCT ON (window_start, sku_id) *,
           strftime(make_timestamp(ts * 1000000), '%Y-%m-%d %H:00:00') AS window_start
    FROM stream_live_dimension_lookup
    ORDER BY ts DESC, seq DESC
), lists AS (FROM base_lists WHERE dt = DATE '2026-06-20')
SELECT w.* REPLACE (
    l.sku_name AS sku_name, l.spu_id AS spu_id, l.spu_name AS spu_name, l.tm_id AS tm_id,
    brand.name AS tm_name, l.category3_id AS category3_id, third.name AS category3_name,
    third.parent_id AS category2_id, middle.name AS category2_name,
    middle.parent_id AS category1_id, top.name AS category1_name
)
FROM stream_sku_order_windows w
LEFT JOIN last_lines l ON l.window_start = w.window_start AND l.sku_id = w.sku_id
LEFT JOIN lists brand ON brand.feed = 'base_trademark' AND brand.id = l.tm_id
LEFT JOIN lists third ON third.feed = 'base_category3' AND third.id = l.category3_id
LEFT JOIN lists middle ON middle.feed = 'base_category2' AND middle.id = third.parent_id
LEFT JOIN lists top ON top.feed = 'base_category1' AND top.id = middle.parent_id
