-- uses: timed_json_lines, change_messages
WITH happened AS (
    SELECT seq, epoch_ms(ts) AS moment, 'view' AS kind, body ->> '$.common.mid' AS mid_id,
           NULL AS amount
    FROM timed_json_lines
    WHERE topic = 'topic_log' AND json_type(body, '$.page') = 'OBJECT'
    UNION
    SELECT seq, epoch_ms(ts * 1000), feed, NULL,
           TRY_CAST(json_extract(data, 'total_amount')::VARCHAR AS DECIMAL(16,2))
    FROM change_messages
    WHERE (type = 'insert' AND feed IN ('user_info', 'cart_info', 'order_info'))
        OR (type = 'update' AND feed = 'payment_info' AND (data ->> 'payment_status') = '1602'
            AND list_contains(json_keys(old), 'payment_status'))
)
SELECT strftime(moment, '%Y-%m-%d %H:00:00') AS window_start,
       count(*) FILTER (kind = 'view') AS page_views, count(DISTINCT mid_id) AS visitors,
       count(*) FILTER (kind = 'user_info') AS registrations,
       count(*) FILTER (kind = 'cart_info') AS cart_adds,
       count(*) FILTER (kind = 'order_info') AS order_count,
       coalesce(sum(amount) FILTER (kind = 'order_info'), 0)::DECIMAL(16,2) AS order_amount,
       count(*) FILTER (kind = 'payment_info') AS payment_count,
       coalesce(sum(amount) FILTER (kind = 'payment_info'), 0)::DECIMAL(16,2) AS payment_amount
FROM happened
GROUP BY ALL
