-- uses: log_messages
SELECT dt, seq, place::INTEGER AS display_no, mid_id, user_id, session_id, page.page_id, e.*, ts
FROM (SELECT *, unnest(displays) AS e, generate_subscripts(displays, 1) AS place FROM log_messages)
