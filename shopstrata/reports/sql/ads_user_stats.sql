-- uses: login_days, history_periods
SELECT today::VARCHAR AS dt, recent_days, count(*) FILTER (day = first_day) AS new_user_count,
       count(DISTINCT user_id) AS active_user_count
FROM login_days
JOIN history_periods ON today - day BETWEEN 0 AND recent_days - 1
GROUP BY ALL
