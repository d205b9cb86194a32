-- uses: dws_sku_favor_add_1d
SELECT dt, tm_id, tm_name, sku_id, sku_name, favor_add_count_1d AS favor_count,
       rank() OVER (PARTITION BY dt, tm_id ORDER BY favor_count DESC) AS rk
FROM dws_sku_favor_add_1d
QUALIFY rk <= 3
