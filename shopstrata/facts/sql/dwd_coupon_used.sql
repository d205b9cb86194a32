-- uses: updates
SELECT dt::VARCHAR AS dt, id, coupon_id, user_id, order_id, left(used_time, 10) AS date_id,
       used_time AS payment_time
FROM updates
WHERE feed = 'coupon_use' AND 'used_time' IN changed
