-- uses: dws_user_sku_order_1d, report_day
SELECT today::VARCHAR AS dt, 30::BIGINT AS recent_days, tm_id, tm_name,
       ((200 * count(*) FILTER (lines > 1) + count(*)) // (2 * count(*)) * 0.01)
           ::DECIMAL(16,2) AS order_repeat_rate
FROM (
    SELECT today, tm_id, tm_name, user_id, sum(order_count_1d) AS lines
    FROM dws_user_sku_order_1d
    JOIN report_day ON dt::DATE BETWEEN today - 29 AND today
    GROUP BY ALL
)
GROUP BY today, tm_id, tm_name
