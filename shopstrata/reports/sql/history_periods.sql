-- uses: history_days
SELECT today, unnest([1, 7, 30]::BIGINT[]) AS recent_days FROM history_days
