-- uses: log_messages
SELECT dt, source, coalesce(target, 'null') AS target, count(*) AS path_count
FROM (
    SELECT dt, 'step-' || row_number() OVER visit || ':' || page.page_id AS source,
           'step-' || (row_number() OVER visit + 1) || ':' || lead(page.page_id) OVER visit AS target
    FROM log_messages
    WHERE page IS NOT NULL
    WINDOW visit AS (PARTITION BY dt, session_id ORDER BY ts NULLS LAST, seq)
)
GROUP BY ALL
