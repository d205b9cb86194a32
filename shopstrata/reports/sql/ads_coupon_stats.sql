-- uses: dwd_coupon_used, dim_coupon
SELECT u.dt, coupon_id, coupon_name, count(*) AS used_count,
       count(DISTINCT [user_id]) AS used_user_count
FROM dwd_coupon_used u
LEFT JOIN dim_coupon c ON c.dt = u.dt AND c.id = u.coupon_id
GROUP BY ALL
