-- uses: change_messages, routed_changes
WITH versions AS (
    SELECT DISTINCT ON (sink_table, row_id, valid_from) sink_table, row_id,
           if(type = 'bootstrap-insert', -9223372036854775807, ts) AS valid_from,
           if(type = 'delete', NULL, payload) AS labels
    FROM routed_changes
    WHERE sink_kind = 'dim'
    ORDER BY ts DESC, seq DESC
), lines AS (
    SELECT DISTINCT seq, dt::VARCHAR AS dt, ts, data ->> 'id' AS id,
           data ->> 'order_id' AS order_id, data ->> 'sku_id' AS sku_id,
           (data ->> 'sku_num')::BIGINT AS sku_num,
           (data ->> 'split_total_amount')::DECIMAL(16,2) AS split_total_amount
    FROM change_messages
    WHERE feed = 'order_detail' AND type = 'insert'
), with_skus AS (
    SELECT lines.*, labels ->> 'sku_name' AS sku_name, labels ->> 'spu_id' AS spu_id,
           labels ->> 'tm_id' AS tm_id, labels ->> 'category3_id' AS category3_id
    FROM lines
    ASOF LEFT JOIN (FROM versions WHERE sink_table = 'dim_sku')
        ON row_id = sku_id AND ts >= valid_from
)
SELECT with_skus.*, labels ->> 'spu_name' AS spu_name
FROM with_skus
ASOF LEFT JOIN (FROM versions WHERE sink_table = 'dim_spu') ON row_id = spu_id AND ts >= valid_from
