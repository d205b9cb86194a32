-- uses: distinct_inserts, dim_province
SELECT left(window_start, 10) AS dt, window_start, province_id, province_name,
       count(DISTINCT o.id) AS order_count, count(DISTINCT user_id) AS buyer_count,
       coalesce(sum(total_amount), 0)::DECIMAL(16,2) AS order_amount
FROM distinct_inserts o
LEFT JOIN dim_province p ON p.dt = '2026-06-20' AND p.id = province_id
WHERE feed = 'order_info'
GROUP BY ALL
