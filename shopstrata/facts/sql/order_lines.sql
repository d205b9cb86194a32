-- uses: inserts
SELECT l.id, l.order_id, o.user_id, l.sku_id, o.province_id, a.activity_id, a.activity_rule_id,
       c.coupon_id, left(l.create_time, 10) AS date_id, l.create_time, l.sku_num,
       (l.sku_num * l.order_price)::DECIMAL(16,2) AS split_original_amount,
       coalesce(l.split_activity_amount, 0) AS split_activity_amount,
       coalesce(l.split_coupon_amount, 0) AS split_coupon_amount,
       l.split_total_amount, l.dt AS landed_on
FROM inserts l
LEFT JOIN inserts o ON o.feed = 'order_info' AND o.dt = l.dt AND o.id = l.order_id
LEFT JOIN inserts a ON a.feed = 'order_detail_activity' AND a.dt = l.dt AND a.order_detail_id = l.id
LEFT JOIN inserts c ON c.feed = 'order_detail_coupon' AND c.dt = l.dt AND c.order_detail_id = l.id
WHERE l.feed = 'order_detail'
