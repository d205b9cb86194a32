-- uses: order_lines, dim_activity
SELECT *, (sign(discount_amount) * sign(original_amount) * 0.01
           * ((2000000 * abs(discount_amount) + 100 * abs(original_amount))::BIGINT
              // nullif(200 * abs(original_amount), 0)::BIGINT))::DECIMAL(16,2) AS discount_rate
FROM (
    SELECT l.activity_rule_id, activity_name, count(DISTINCT order_id) AS order_count,
           coalesce(sum(split_original_amount), 0)::DECIMAL(16,2) AS original_amount,
           sum(split_activity_amount)::DECIMAL(16,2) AS discount_amount
    FROM order_lines l
    LEFT JOIN dim_activity a ON a.dt = '2026-06-20' AND a.activity_rule_id = l.activity_rule_id
    WHERE date_id IS NOT NULL AND l.activity_rule_id IS NOT NULL
    GROUP BY ALL
)
