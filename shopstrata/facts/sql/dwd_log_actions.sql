-- uses: log_messages
SELECT dt, seq, place::INTEGER AS action_no, mid_id, user_id, session_id, page.page_id,
       e.action_id, e.item, e.item_type, e.ts AS action_ts
FROM (SELECT *, unnest(actions) AS e, generate_subscripts(actions, 1) AS place FROM log_messages)
