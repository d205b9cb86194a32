-- uses: timed_json_lines
SELECT seq, dt, body ->> 'table' AS feed, body ->> 'type' AS type, ts,
       json_extract(body, 'data') AS data, json_extract(body, 'old') AS old
FROM timed_json_lines
WHERE topic = 'topic_db' AND json_type(body, '$.table') = 'VARCHAR'
    AND json_type(body, '$.type') = 'VARCHAR' AND json_type(body, '$.data') = 'OBJECT'
