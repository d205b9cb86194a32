-- uses: dwd_page_view, dwd_cart_add, order_lines, dwd_pay_detail, history_days
WITH devices AS (
    SELECT dt::DATE AS today, count(*) FILTER (page_id = 'home') AS home_count,
           count(*) FILTER (page_id = 'good_detail') AS good_detail_count
    FROM (SELECT DISTINCT dt, page_id, mid_id, brand, model, operate_system FROM dwd_page_view)
    WHERE page_id IN ('home', 'good_detail')
    GROUP BY ALL
), users AS (
    SELECT 'cart' AS stage, date_id::DATE AS today, user_id FROM dwd_cart_add
    UNION SELECT 'order', date_id::DATE, user_id FROM order_lines
    UNION SELECT 'payment', date_id::DATE, user_id FROM dwd_pay_detail
)
SELECT today::VARCHAR AS dt, home_count, good_detail_count,
       count(*) FILTER (stage = 'cart') AS cart_count,
       count(*) FILTER (stage = 'order') AS order_count,
       count(*) FILTER (stage = 'payment') AS payment_count
FROM history_days
LEFT JOIN devices USING (today)
LEFT JOIN users USING (today)
GROUP BY ALL
