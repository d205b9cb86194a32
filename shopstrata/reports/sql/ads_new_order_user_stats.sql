-- uses: order_lines, history_periods
SELECT today::VARCHAR AS dt, recent_days, count(*) AS new_order_user_count
FROM (SELECT min(date_id)::DATE AS day FROM order_lines WHERE user_id IS NOT NULL GROUP BY user_id)
JOIN history_periods ON today - day BETWEEN 0 AND recent_days - 1
GROUP BY ALL
