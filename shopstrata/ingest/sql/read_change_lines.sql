-- uses: change_messages, change_feeds
WITH good AS (SELECT DISTINCT * FROM change_messages),
declared AS (SELECT seq, data, old FROM good JOIN change_feeds USING (feed))
SELECT l.seq, l.dt::VARCHAR AS dt,
       CASE WHEN g.seq IS NULL THEN 'rejected' WHEN d.seq IS NULL THEN 'other_table'
            ELSE 'loaded' END AS status,
       g.feed, g.type, g.ts, d.data ->> 'id' AS id, d.data ->> 'user_id' AS user_id,
       CASE WHEN json_type(d.data, '$.sku_num') LIKE '%BIGINT'
            THEN (d.data ->> 'sku_num')::BIGINT END AS sku_num,
       TRY_CAST(json_extract(d.data, 'total_amount')::VARCHAR AS DECIMAL(16,2)) AS total_amount,
       TRY_CAST(json_extract(d.data, 'feight_fee')::VARCHAR AS DECIMAL(16,2)) AS freight_fee,
       CASE WHEN json_type(d.old) = 'OBJECT'
            THEN coalesce(array_to_string(list_sort(json_keys(d.old)), ','), '')
       END AS changed_fields
FROM landing_lines l
LEFT JOIN good g ON g.seq = l.seq
LEFT JOIN declared d ON d.seq = l.seq
WHERE l.feed = 'topic_db'
