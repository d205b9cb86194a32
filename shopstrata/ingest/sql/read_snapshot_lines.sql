SELECT seq, dt::VARCHAR AS dt, f[1] AS id, f[2] AS user_id, f[3] AS sku_id,
       CASE WHEN regexp_full_match(f[4], '-?[0-9]{1,14}(\.[0-9]{1,2})?')
            THEN f[4]::DECIMAL(16,2) END AS cart_price,
       CASE WHEN regexp_full_match(f[5], '-?[0-9]{1,18}') THEN f[5]::BIGINT END AS sku_num,
       f[6] AS img_url, f[7] AS sku_name, f[8] AS is_checked, f[9] AS create_time,
       f[10] AS operate_time, f[11] AS is_ordered, f[12] AS order_time
FROM (
    SELECT seq, dt, [nullif(part, '') FOR part IN string_split(line, e'\t')] AS f
    FROM landing_lines
    WHERE feed = 'cart_info' AND line IS NOT NULL
)
