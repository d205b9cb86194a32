-- uses: timed_json_lines
WITH good AS (
    SELECT DISTINCT seq, json_transform(body, '{
        "common": {"ar": "TEXT", "ba": "TEXT", "ch": "TEXT", "is_new": "TEXT", "md": "TEXT",
                   "mid": "TEXT", "os": "TEXT", "sid": "TEXT", "uid": "TEXT", "vc": "TEXT"},
        "page": {"during_time": "TEXT", "item": "TEXT", "item_type": "TEXT", "last_page_id": "TEXT",
                 "page_id": "TEXT", "from_pos_id": "TEXT", "from_pos_seq": "TEXT",
                 "refer_id": "TEXT"},
        "actions": [{"action_id": "TEXT", "item": "TEXT", "item_type": "TEXT", "ts": "BIGINT"}],
        "displays": [{"display_type": "TEXT", "item": "TEXT", "item_type": "TEXT",
                      "pos_seq": "TEXT", "pos_id": "TEXT"}],
        "start": {"entry": "TEXT", "first_open": "BIGINT", "loading_time": "BIGINT",
                  "open_ad_id": "BIGINT", "open_ad_ms": "BIGINT", "open_ad_skip_ms": "BIGINT"},
        "err": {"error_code": "BIGINT", "msg": "TEXT"},
        "ts": "BIGINT"
    }') AS message
    FROM timed_json_lines
)
SELECT seq, dt::VARCHAR AS dt, if(message IS NULL, 'rejected', 'loaded') AS status, message.*
FROM landing_lines
LEFT JOIN good USING (seq)
WHERE feed = 'topic_log'
