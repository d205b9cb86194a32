-- uses: timed_views
SELECT left(sent_at, 15) || '0:00' AS window_start, channel, is_new, count(*) AS page_count,
       count(DISTINCT mid_id) AS visitor_count, count(DISTINCT session_id) AS session_count,
       sum(CASE WHEN regexp_full_match(v.during_time, '-?[0-9]{1,15}')
                THEN TRY_CAST(v.during_time AS BIGINT) ELSE 0 END)::BIGINT AS during_time
FROM timed_views v
GROUP BY ALL
