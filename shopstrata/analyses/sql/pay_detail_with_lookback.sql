-- uses: paid_events, order_lines
WITH payments AS (
    SELECT *, unnest([0, 1, 2]) AS lookback_days
    FROM (SELECT dt, order_id, row_number() OVER () AS event_no FROM paid_events)
)
SELECT p.dt::VARCHAR AS dt, lookback_days, count(DISTINCT event_no) AS event_count,
       count(*) FILTER (l.order_id IS NULL) AS unmatched_count, count(l.order_id) AS line_count,
       coalesce(sum(split_total_amount), 0)::DECIMAL(16,2) AS payment_amount
FROM payments p
LEFT JOIN order_lines l ON l.order_id = p.order_id AND landed_on <= p.dt
    AND p.dt - date_id::DATE BETWEEN 0 AND lookback_days
GROUP BY ALL
