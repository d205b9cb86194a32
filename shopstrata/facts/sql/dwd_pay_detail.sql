-- uses: paid_events, order_lines, dictionary
SELECT l.id, l.order_id, l.user_id, sku_id, province_id, activity_id, activity_rule_id, coupon_id,
       payment_type AS payment_type_code, meaning AS payment_type_name,
       left(callback_time, 10) AS date_id, callback_time, sku_num, split_original_amount,
       split_activity_amount, split_coupon_amount, split_total_amount AS split_payment_amount
FROM paid_events p
LEFT JOIN dictionary ON listed_on = p.dt AND code_group = '11' AND code = payment_type
LEFT JOIN order_lines l ON l.order_id = p.order_id AND landed_on = p.dt AND l.date_id::DATE = p.dt
