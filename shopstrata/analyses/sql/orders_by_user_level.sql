-- uses: order_lines
WITH profiles AS (
    SELECT DISTINCT ON (data.id, dt) data.id, dt, data.user_level, data.gender
    FROM db_changes
    WHERE feed = 'user_info'
    ORDER BY ts DESC, seq DESC
)
SELECT date_id AS dt, user_level, gender, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS buyer_count,
       sum(split_total_amount)::DECIMAL(16,2) AS order_total_amount
FROM order_lines l
ASOF LEFT JOIN profiles p ON p.id = l.user_id AND date_id::DATE >= p.dt
WHERE date_id IS NOT NULL
GROUP BY ALL
