-- uses: order_milestones, history_days
SELECT today::VARCHAR AS dt, (sum(wait) // count(wait))::BIGINT AS order_to_pay_interval_avg
FROM history_days
LEFT JOIN (
    SELECT payment_date_id::DATE AS today,
           date_diff('second', order_time::TIMESTAMP, payment_time::TIMESTAMP) AS wait
    FROM order_milestones
) USING (today)
GROUP BY ALL
