-- uses: dwd_page_view
SELECT user_id, count(DISTINCT dt) FILTER (dt <= '2026-06-13') AS active_days,
       DATE '2026-06-13' - (max(dt) FILTER (dt <= '2026-06-13'))::DATE AS days_since_active,
       NOT bool_or(dt BETWEEN '2026-06-14' AND '2026-06-20') AS stayed_away
FROM dwd_page_view
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING active_days > 0
