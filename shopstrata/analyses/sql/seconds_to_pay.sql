-- uses: inserts, paid_events
SELECT p.payment_type,
       date_diff('second', o.create_time::TIMESTAMP, p.callback_time::TIMESTAMP) AS wait
FROM (SELECT DISTINCT ON (id) * FROM inserts WHERE feed = 'order_info' ORDER BY dt, ts, seq) o
JOIN (SELECT DISTINCT ON (order_id) * FROM paid_events ORDER BY dt, ts, seq) p ON p.order_id = o.id
WHERE wait IS NOT NULL
