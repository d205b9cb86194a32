-- uses: log_messages
SELECT 'start' AS fact, dt, seq, ts, mid_id, channel, version_code, start.*
FROM log_messages WHERE start IS NOT NULL
UNION ALL BY NAME
SELECT 'error' AS fact, dt, seq, ts, mid_id, channel, version_code, err.*
FROM log_messages WHERE err IS NOT NULL
