WITH users AS (
    SELECT min(dt) AS first_day, max(dt) AS last_day
    FROM db_changes
    WHERE feed = 'user_info' AND data.id IS NOT NULL AND dt <= DATE '2026-06-19'
    GROUP BY data.id
), listed AS (
    SELECT 'sku_info' AS feed, dt FROM sku_info
    UNION ALL SELECT feed, dt FROM base_lists
    UNION ALL SELECT feed, dt FROM promotions
)
SELECT table_name, '2026-06-19' AS dt,
       (SELECT count(*) FROM listed WHERE feed = source AND dt = DATE '2026-06-19') AS row_count
FROM (VALUES
    ('dim_sku', 'sku_info'), ('dim_province', 'base_province'), ('dim_coupon', 'coupon_info'),
    ('dim_activity', 'activity_rule'), ('dim_promotion_pos', 'promotion_pos'),
    ('dim_promotion_refer', 'promotion_refer')
) AS dimensions(table_name, source)
UNION ALL
SELECT 'dim_user_zip', '9999-12-31', count(*) FROM users
UNION ALL
SELECT 'dim_user_zip', '2026-06-18', count(*)
FROM users WHERE last_day = DATE '2026-06-19' AND first_day < last_day
