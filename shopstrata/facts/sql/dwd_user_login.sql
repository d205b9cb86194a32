-- uses: log_messages
SELECT DISTINCT ON (dt, session_id) dt, session_id, user_id, date_id, sent_at AS login_time,
       channel, province_id, version_code, mid_id, brand, model, operate_system
FROM log_messages
WHERE page IS NOT NULL AND user_id IS NOT NULL
ORDER BY ts NULLS LAST, seq
