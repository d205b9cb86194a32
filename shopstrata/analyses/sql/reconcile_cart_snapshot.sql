WITH newest AS (
    SELECT DISTINCT ON (days.dt, data.id) days.dt, type, data.*
    FROM (SELECT DISTINCT dt FROM cart_info) days
    JOIN db_changes c ON c.dt <= days.dt
    WHERE feed = 'cart_info' AND data.id IS NOT NULL
    ORDER BY ts DESC, seq DESC
)
SELECT coalesce(s.dt, r.dt)::VARCHAR AS dt, coalesce(s.id, r.id) AS id,
       CASE WHEN r.id IS NULL THEN 'only_in_snapshot' WHEN s.id IS NULL THEN 'only_in_changes'
            ELSE 'differs' END AS problem,
       s.sku_num AS snapshot_sku_num, r.sku_num AS replayed_sku_num
FROM cart_info s
FULL JOIN (SELECT * FROM newest WHERE type <> 'delete') r ON r.dt = s.dt AND r.id = s.id
WHERE (s.id, s.user_id, s.sku_id, s.sku_num, s.is_ordered)
    IS DISTINCT FROM (r.id, r.user_id, r.sku_id, r.sku_num, r.is_ordered)
