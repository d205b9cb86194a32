-- uses: order_lines, dim_province
SELECT date_id AS dt, province_id, province_name, area_code, iso_code, iso_3166_2,
       count(DISTINCT order_id) AS order_count_1d,
       sum(split_original_amount)::DECIMAL(16,2) AS order_original_amount_1d,
       sum(split_activity_amount)::DECIMAL(16,2) AS activity_reduce_amount_1d,
       sum(split_coupon_amount)::DECIMAL(16,2) AS coupon_reduce_amount_1d,
       sum(split_total_amount)::DECIMAL(16,2) AS order_total_amount_1d
FROM order_lines
LEFT JOIN dim_province p ON p.dt = date_id AND p.id = province_id
WHERE date_id IS NOT NULL
GROUP BY ALL
