-- uses: inserts, updates
SELECT * FROM (
    SELECT seq,
           MAP {'cart_info': 'cart_add', 'order_detail': 'order_line', 'favor_info': 'favor_add',
                'user_info': 'register', 'comment_info': 'comment',
                'order_refund_info': 'refund_request'}[feed] AS fact,
           id, if(feed = 'user_info', id, user_id) AS user_id, sku_id, order_id,
           create_time AS event_time
    FROM inserts
    UNION
    SELECT seq, CASE
        WHEN feed = 'coupon_use' AND 'used_time' IN changed THEN 'coupon_used'
        WHEN feed = 'payment_info' AND payment_status = '1602' AND 'payment_status' IN changed
            THEN 'payment'
        WHEN feed = 'refund_payment' AND refund_status = '0705' AND 'refund_status' IN changed
            THEN 'refund_paid'
    END, id, user_id, sku_id, order_id, if(feed = 'coupon_use', used_time, callback_time)
    FROM updates
)
WHERE fact IS NOT NULL
