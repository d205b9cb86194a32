-- uses: log_messages
SELECT dt, province_id, brand, channel, is_new, model, mid_id, operate_system, user_id,
       version_code, page.item AS page_item, page.item_type AS page_item_type, page.last_page_id,
       page.page_id, page.from_pos_id, page.from_pos_seq, page.refer_id, date_id,
       sent_at AS view_time, session_id,
       CASE WHEN regexp_full_match(page.during_time, '-?[0-9]{1,15}')
            THEN TRY_CAST(page.during_time AS BIGINT) END AS during_time
FROM log_messages
WHERE page IS NOT NULL
