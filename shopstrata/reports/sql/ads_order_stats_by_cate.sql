-- uses: dws_user_sku_order_1d, report_periods
SELECT today::VARCHAR AS dt, recent_days, COLUMNS('^category'),
       sum(if(today - d.dt::DATE < recent_days, order_count_1d, 0))::BIGINT AS order_count,
       count(DISTINCT user_id) FILTER (today - d.dt::DATE < recent_days) AS order_user_count
FROM dws_user_sku_order_1d d
JOIN report_periods ON today - d.dt::DATE BETWEEN 0 AND if(recent_days = 1, 0, 29)
GROUP BY ALL
