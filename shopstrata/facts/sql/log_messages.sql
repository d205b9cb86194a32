SELECT dt::VARCHAR AS dt, seq, ts, page, actions, displays, start, err,
       strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS sent_at, left(sent_at, 10) AS date_id,
       common.mid AS mid_id, common.uid AS user_id, common.sid AS session_id, common.is_new,
       common.ch AS channel, common.ar AS province_id, common.vc AS version_code,
       common.ba AS brand, common.md AS model, common.os AS operate_system
FROM app_log
