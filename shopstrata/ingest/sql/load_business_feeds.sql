-- uses: snapshot_feeds, change_feeds, change_messages
WITH targets AS (
    SELECT 'ods_' || feed || '_full' AS table_name FROM snapshot_feeds
    UNION ALL SELECT 'ods_' || feed || '_inc' FROM change_feeds
), arrived AS (
    SELECT 'ods_' || feed || '_full' AS table_name, dt, seq FROM landing_lines WHERE line IS NOT NULL
    UNION ALL SELECT 'ods_' || feed || '_inc', dt, seq FROM change_messages
)
SELECT table_name, dt::VARCHAR AS dt, if(count(seq) > 0, 'loaded', 'skipped') AS status,
       count(seq) AS row_count
FROM (SELECT table_name, unnest((SELECT list(DISTINCT dt) FROM landing_lines)) AS dt FROM targets)
LEFT JOIN arrived USING (table_name, dt)
GROUP BY ALL
