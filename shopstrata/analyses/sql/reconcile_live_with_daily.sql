-- uses: stream_province_order_windows, dws_province_order_1d
WITH live AS (
    SELECT dt, province_id, sum(order_count) AS orders, sum(order_amount) AS amount
    FROM stream_province_order_windows GROUP BY ALL
)
SELECT coalesce(l.dt, d.dt) AS dt, coalesce(l.province_id, d.province_id) AS province_id,
       coalesce(orders, 0)::BIGINT AS live_order_count,
       coalesce(order_count_1d, 0) AS daily_order_count,
       daily_order_count - live_order_count AS count_gap,
       coalesce(amount, 0)::DECIMAL(16,2) AS live_amount,
       coalesce(order_total_amount_1d, 0)::DECIMAL(16,2) AS daily_amount,
       (daily_amount - live_amount)::DECIMAL(16,2) AS amount_gap,
       CASE WHEN d.dt IS NULL THEN 'only_live' WHEN l.dt IS NULL THEN 'only_daily'
            WHEN count_gap = 0 AND amount_gap = 0 THEN 'equal' ELSE 'differs' END AS status
FROM live l
FULL JOIN dws_province_order_1d d
    ON l.dt = d.dt AND l.province_id IS NOT DISTINCT FROM d.province_id
