SELECT feed, dt, ts, seq, map_keys(old) AS changed, data.* FROM db_changes WHERE type = 'update'
