-- uses: routed_changes
SELECT sink_table, row_id, seq, ts, field_names, payload
FROM (
    SELECT DISTINCT ON (sink_table, row_id) *
    FROM routed_changes
    WHERE sink_kind = 'dim' AND row_id IS NOT NULL
    ORDER BY ts DESC, seq DESC
)
WHERE type <> 'delete'
