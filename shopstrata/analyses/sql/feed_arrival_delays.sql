SELECT dt::VARCHAR AS dt, feed, (dt - DATE '1970-01-01' - sent_on)::INTEGER AS days_late,
       count(DISTINCT seq) AS message_count, count(*) - count(DISTINCT seq) AS repeat_count
FROM (
    SELECT 'app_log' AS feed, dt, seq, floor(ts / 86400000) AS sent_on FROM app_log
    UNION ALL
    SELECT feed, dt, seq, floor(ts / 86400) FROM db_changes
)
GROUP BY ALL
