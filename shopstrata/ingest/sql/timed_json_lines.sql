SELECT seq, dt, feed AS topic, body, TRY_CAST(body ->> '$.ts' AS BIGINT) AS ts
FROM (SELECT *, TRY_CAST(line AS JSON) AS body FROM landing_lines WHERE feed LIKE 'topic%')
WHERE json_type(body, '$.ts') IN ('BIGINT', 'UBIGINT')
