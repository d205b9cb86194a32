-- uses: dwd_page_view, history_periods
SELECT today::VARCHAR AS dt, recent_days, channel, count(*) AS view_count,
       count(DISTINCT mid_id) AS visitor_count
FROM dwd_page_view v
JOIN history_periods ON today - v.dt::DATE BETWEEN 0 AND recent_days - 1
GROUP BY ALL
