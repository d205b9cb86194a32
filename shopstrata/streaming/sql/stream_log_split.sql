-- uses: load_log_days
WITH lines AS (SELECT DISTINCT * FROM load_log_days),
parts AS (
    SELECT 'dirty' AS sink, seq, 0 AS place, NULL AS detail FROM lines WHERE status = 'rejected'
    UNION ALL SELECT 'page', seq, 0, page.page_id FROM lines WHERE page IS NOT NULL
    UNION ALL SELECT 'start', seq, 0, start.entry FROM lines WHERE start IS NOT NULL
    UNION ALL SELECT 'error', seq, 0, err.error_code::VARCHAR FROM lines WHERE err IS NOT NULL
    UNION ALL
    SELECT 'action', seq, generate_subscripts(actions, 1), unnest(actions).action_id FROM lines
    UNION ALL
    SELECT 'display', seq, generate_subscripts(displays, 1), unnest(displays).item FROM lines
)
SELECT sink, seq, place::INTEGER AS element_no, common.mid AS mid_id, ts, detail
FROM parts
JOIN lines USING (seq)
