-- uses: change_messages
WITH ruled AS (
    SELECT DISTINCT ON (message.seq, sink_table) message.*, rule.* EXCLUDE (seq, ts, dt)
    FROM change_messages AS message JOIN route_changes AS rule ON rule.ts <= message.ts
    ORDER BY rule.ts DESC, rule.seq DESC
)
SELECT sink_table, seq, type, ts, data ->> 'id' AS row_id,
       coalesce(array_to_string(kept, ','), '') AS field_names,
       to_json(map(kept, [json_extract(data, name) FOR name IN kept]))::VARCHAR AS payload
FROM (
    SELECT *, list_sort([
        name FOR name IN json_keys(data) IF sink_columns IS NULL
        OR list_contains([trim(part) FOR part IN string_split(sink_columns, ',')], name)
    ]) AS kept
    FROM ruled
    WHERE op <> 'delete' AND sink_kind = 'fact' AND source_table = feed
        AND (source_type IS NULL OR source_type = type)
)
