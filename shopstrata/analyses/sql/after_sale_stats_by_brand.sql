-- uses: inserts, labelled_skus
SELECT *,
       ((20000 * refund_count + line_count) // nullif(2 * line_count, 0) * 0.01)
           ::DECIMAL(16,2) AS refund_rate,
       ((20000 * good_count + comment_count) // nullif(2 * comment_count, 0) * 0.01)
           ::DECIMAL(16,2) AS good_rate
FROM (
    SELECT tm_id, tm_name, count(*) FILTER (feed = 'order_detail') AS line_count,
           coalesce(sum(split_total_amount), 0)::DECIMAL(16,2) AS order_amount,
           count(*) FILTER (feed = 'order_refund_info') AS refund_count,
           coalesce(sum(i.refund_amount), 0)::DECIMAL(16,2) AS refund_amount,
           count(*) FILTER (feed = 'comment_info') AS comment_count,
           count(*) FILTER (feed = 'comment_info' AND appraise = '1201') AS good_count
    FROM inserts i
    LEFT JOIN labelled_skus s ON s.dt = DATE '2026-06-20' AND s.id = i.sku_id
    WHERE feed IN ('order_detail', 'order_refund_info', 'comment_info')
    GROUP BY ALL
)
