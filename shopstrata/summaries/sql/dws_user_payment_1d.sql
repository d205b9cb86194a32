-- uses: dwd_pay_detail
SELECT date_id AS dt, user_id, count(DISTINCT order_id) AS payment_count_1d,
       sum(sku_num)::BIGINT AS payment_num_1d,
       sum(split_payment_amount)::DECIMAL(16,2) AS payment_amount_1d
FROM dwd_pay_detail
WHERE date_id IS NOT NULL
GROUP BY ALL
