-- uses: routed_changes
SELECT * EXCLUDE (sink_kind) FROM routed_changes WHERE sink_kind = 'fact'
