-- uses: inserts, updates, dictionary
WITH happened AS (
    SELECT 'comment' AS fact, '12' AS code_group, dt, id, user_id, order_id, sku_id,
           create_time AS event_time, appraise AS code, NULL AS units, NULL AS amount
    FROM inserts WHERE feed = 'comment_info'
    UNION ALL
    SELECT 'refund_request', '13', dt, id, user_id, order_id, sku_id,
           create_time, refund_reason_type, refund_num, refund_amount
    FROM inserts WHERE feed = 'order_refund_info'
    UNION ALL
    SELECT 'refund_paid', '11', dt, id, NULL, order_id, sku_id,
           callback_time, payment_type, NULL, total_amount
    FROM updates
    WHERE feed = 'refund_payment' AND refund_status = '0705' AND 'refund_status' IN changed
)
SELECT fact, dt::VARCHAR AS dt, id, user_id, order_id, sku_id, event_time, h.code,
       meaning AS code_name, units, amount
FROM happened h
LEFT JOIN dictionary d ON listed_on = dt AND d.code_group = h.code_group AND d.code = h.code
