-- uses: login_days, history_days
SELECT *, ((20000 * retention_count + new_user_count) // (2 * new_user_count) * 0.01)
              ::DECIMAL(16,2) AS retention_rate
FROM (
    SELECT today::VARCHAR AS dt, first_day::VARCHAR AS create_date,
           (today - first_day)::INTEGER AS retention_day,
           count(*) FILTER (day = today) AS retention_count,
           count(DISTINCT user_id) AS new_user_count
    FROM login_days
    JOIN history_days ON today - first_day BETWEEN 1 AND 7
    GROUP BY ALL
)
