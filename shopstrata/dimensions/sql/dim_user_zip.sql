-- uses: mask_user_contacts
WITH last_of_day AS (
    SELECT DISTINCT ON (data.id, dt) seq, dt, data
    FROM db_changes
    WHERE feed = 'user_info' AND data.id IS NOT NULL
    ORDER BY ts DESC, seq DESC
)
SELECT masked.* EXCLUDE (seq), v.data.user_level, v.data.birthday, v.data.gender,
       v.data.create_time, v.data.operate_time, v.dt::VARCHAR AS start_date,
       (SELECT coalesce((min(later.dt) - 1)::VARCHAR, '9999-12-31')
        FROM last_of_day later
        WHERE later.data.id = v.data.id AND later.dt > v.dt) AS end_date
FROM last_of_day v
JOIN (SELECT DISTINCT * FROM mask_user_contacts) masked ON masked.seq = v.seq
