-- uses: updates
SELECT dt, ts, seq, id, order_id, user_id, payment_type, callback_time, total_amount
FROM updates
WHERE feed = 'payment_info' AND payment_status = '1602' AND 'payment_status' IN changed
