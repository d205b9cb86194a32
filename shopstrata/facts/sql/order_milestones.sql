-- uses: inserts, paid_events
WITH placed AS (
    SELECT DISTINCT ON (id) * FROM inserts
    WHERE feed = 'order_info' AND id IS NOT NULL
    ORDER BY dt, ts, seq
), finished AS (
    SELECT DISTINCT ON (o.id) o.id, s.dt, s.create_time
    FROM placed o
    JOIN inserts s ON s.order_id = o.id AND s.dt >= o.dt
    WHERE s.feed = 'order_status_log' AND s.order_status = '1004' AND s.create_time IS NOT NULL
    ORDER BY s.dt, s.ts, s.seq
), paid AS (
    SELECT DISTINCT ON (o.id) o.id, p.callback_time, p.total_amount
    FROM placed o
    LEFT JOIN finished f ON f.id = o.id
    JOIN paid_events p ON p.order_id = o.id
    WHERE p.callback_time IS NOT NULL AND p.dt >= o.dt AND (f.dt IS NULL OR p.dt <= f.dt)
    ORDER BY p.dt, p.ts, p.seq
)
SELECT o.id AS order_id, o.user_id, o.province_id,
       left(o.create_time, 10) AS order_date_id, o.create_time AS order_time,
       left(p.callback_time, 10) AS payment_date_id, p.callback_time AS payment_time,
       left(f.create_time, 10) AS finish_date_id, f.create_time AS finish_time,
       o.original_total_amount AS order_original_amount,
       o.activity_reduce_amount AS order_activity_amount,
       o.coupon_reduce_amount AS order_coupon_amount, o.total_amount AS order_total_amount,
       p.total_amount AS payment_amount, o.dt AS placed_on, f.dt AS finished_on
FROM placed o
LEFT JOIN finished f ON f.id = o.id
LEFT JOIN paid p ON p.id = o.id
