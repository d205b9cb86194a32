-- uses: order_milestones, dwd_user_login, history_days
WITH versions AS (
    SELECT DISTINCT data.id, dt AS day FROM db_changes WHERE feed = 'user_info' AND data.id IS NOT NULL
)
SELECT today::VARCHAR AS dt,
       (SELECT count(DISTINCT id) FROM versions WHERE day <= today) AS open_users,
       (SELECT count(*) - count(DISTINCT id) FROM versions WHERE day <= today) AS closed_versions,
       (SELECT count(*) FROM order_milestones
        WHERE placed_on <= today AND (finished_on IS NULL OR finished_on > today)) AS open_orders,
       (SELECT count(*) FROM order_milestones WHERE finished_on <= today) AS finished_orders,
       (SELECT count(DISTINCT user_id) FROM dwd_user_login l WHERE l.dt::DATE <= today) AS login_users
FROM history_days
