SELECT feed, dt, ts, seq, data.* FROM db_changes WHERE type = 'insert'
