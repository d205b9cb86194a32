-- uses: inserts, log_messages
SELECT u.dt::VARCHAR AS dt, u.id AS user_id, left(create_time, 10) AS date_id, create_time,
       m.channel, m.province_id, m.version_code, m.mid_id, m.brand, m.model, m.operate_system
FROM inserts u
LEFT JOIN log_messages m ON m.page.page_id = 'register' AND m.dt::DATE = u.dt AND m.user_id = u.id
WHERE feed = 'user_info'
