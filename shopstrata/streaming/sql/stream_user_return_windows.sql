-- uses: timed_views
SELECT window_start, count(*) AS active_user_count, count(*) FILTER (gap IS NULL) AS new_user_count,
       count(*) FILTER (gap >= 8) AS back_user_count
FROM (
    SELECT min(hour_start) AS window_start,
           date_id::DATE - lag(date_id::DATE) OVER (PARTITION BY user_id ORDER BY date_id) AS gap
    FROM timed_views
    WHERE user_id IS NOT NULL
    GROUP BY user_id, date_id
)
GROUP BY ALL
