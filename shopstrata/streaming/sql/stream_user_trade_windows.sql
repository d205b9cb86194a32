-- uses: inserts, paid_events
SELECT strftime(epoch_ms(ts * 1000), '%Y-%m-%d %H:00:00') AS window_start, user_id,
       count(*) FILTER (feed = 'cart_info') AS cart_add_count,
       coalesce(sum(sku_num) FILTER (feed = 'cart_info'), 0)::BIGINT AS cart_add_num,
       count(DISTINCT id) FILTER (feed = 'order_info') AS order_count,
       coalesce(sum(total_amount) FILTER (feed = 'order_info'), 0)::DECIMAL(16,2) AS order_amount,
       count(DISTINCT id) FILTER (feed = 'paid') AS payment_count,
       coalesce(sum(total_amount) FILTER (feed = 'paid'), 0)::DECIMAL(16,2) AS payment_amount
FROM (
    SELECT feed, seq, ts, user_id, id, sku_num, total_amount
    FROM inserts WHERE feed IN ('cart_info', 'order_info')
    UNION
    SELECT 'paid', seq, ts, user_id, order_id, NULL, total_amount FROM paid_events
)
GROUP BY ALL
