-- uses: inserts
SELECT DISTINCT ON (l.seq) l.seq, l.id, l.order_id, o.user_id, l.sku_id, o.province_id,
       a.activity_id, a.activity_rule_id, c.coupon_id, l.create_time, l.sku_num,
       (l.sku_num * l.order_price)::DECIMAL(16,2) AS split_original_amount,
       coalesce(l.split_activity_amount, 0) AS split_activity_amount,
       coalesce(l.split_coupon_amount, 0) AS split_coupon_amount, l.split_total_amount
FROM inserts l
LEFT JOIN inserts o ON o.feed = 'order_info' AND o.id = l.order_id AND abs(o.ts - l.ts) <= 60
LEFT JOIN inserts a
    ON a.feed = 'order_detail_activity' AND a.order_detail_id = l.id AND abs(a.ts - l.ts) <= 60
LEFT JOIN inserts c
    ON c.feed = 'order_detail_coupon' AND c.order_detail_id = l.id AND abs(c.ts - l.ts) <= 60
WHERE l.feed = 'order_detail'
ORDER BY o.seq, a.seq, c.seq
