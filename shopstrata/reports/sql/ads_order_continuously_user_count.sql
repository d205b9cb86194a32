-- uses: order_lines, history_days
WITH order_days AS (SELECT DISTINCT user_id, date_id::DATE AS day FROM order_lines),
runs AS (
    SELECT a.user_id, a.day AS first_day, c.day AS last_day
    FROM order_days a
    JOIN order_days b ON b.user_id = a.user_id AND b.day = a.day + 1
    JOIN order_days c ON c.user_id = a.user_id AND c.day = a.day + 2
)
SELECT today::VARCHAR AS dt, 7::BIGINT AS recent_days,
       count(DISTINCT user_id) AS order_continuously_user_count
FROM history_days
LEFT JOIN runs ON first_day > today - 7 AND last_day <= today
GROUP BY today
