-- uses: dws_user_order_1d, report_day
SELECT today::VARCHAR AS dt, user_id, min(d.dt) AS order_date_first, max(d.dt) AS order_date_last,
       sum(order_count_1d)::BIGINT AS order_count_td,
       coalesce(sum(order_num_1d), 0)::BIGINT AS order_num_td,
       coalesce(sum(order_original_amount_1d), 0)::DECIMAL(16,2) AS original_amount_td,
       sum(activity_reduce_amount_1d)::DECIMAL(16,2) AS activity_reduce_amount_td,
       sum(coupon_reduce_amount_1d)::DECIMAL(16,2) AS coupon_reduce_amount_td,
       coalesce(sum(order_total_amount_1d), 0)::DECIMAL(16,2) AS total_amount_td
FROM dws_user_order_1d d
JOIN report_day ON d.dt::DATE <= today
WHERE user_id IS NOT NULL
GROUP BY ALL
