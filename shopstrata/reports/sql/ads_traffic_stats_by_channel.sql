-- uses: dws_session_page_view_1d, report_periods
SELECT today::VARCHAR AS dt, recent_days, channel, count(DISTINCT mid_id) AS uv_count,
       (sum(during_time_1d) // (1000 * count(during_time_1d)))::BIGINT AS avg_duration_sec,
       (sum(page_count_1d) // count(*))::BIGINT AS avg_page_count, count(*) AS sv_count,
       ((200 * count(*) FILTER (page_count_1d = 1) + count(*)) // (2 * count(*)) * 0.01)
           ::DECIMAL(16,2) AS bounce_rate
FROM dws_session_page_view_1d s
JOIN report_periods ON today - s.dt::DATE BETWEEN 0 AND recent_days - 1
GROUP BY ALL
