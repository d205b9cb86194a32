-- uses: paid_events, inserts, dictionary
SELECT DISTINCT p.seq AS payment_seq, l.seq AS line_seq, l.id, l.order_id, p.user_id, l.sku_id,
       p.payment_type AS payment_type_code, meaning AS payment_type_name, p.callback_time,
       l.sku_num, l.split_total_amount AS split_payment_amount
FROM paid_events p
JOIN inserts l
    ON l.feed = 'order_detail' AND l.order_id = p.order_id AND p.ts - l.ts BETWEEN 0 AND 172800
LEFT JOIN dictionary
    ON listed_on = DATE '2026-06-20' AND code_group = '11' AND code = p.payment_type
