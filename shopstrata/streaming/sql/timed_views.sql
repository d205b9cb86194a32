-- uses: log_messages
SELECT DISTINCT seq, ts, sent_at, date_id, left(sent_at, 13) || ':00:00' AS hour_start,
       channel, is_new, mid_id, user_id, session_id, page.page_id, page.during_time
FROM log_messages
WHERE page IS NOT NULL AND ts IS NOT NULL
