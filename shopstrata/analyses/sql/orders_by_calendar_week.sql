-- uses: order_lines
SELECT (day - (isodow(day) - 1)::INTEGER)::VARCHAR AS week_start, week(day)::VARCHAR AS week_id,
       if(isodow(day) > 5 OR holiday_date IS NOT NULL, '0', '1') AS is_workday,
       count(DISTINCT day) AS day_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS buyer_count,
       sum(split_total_amount)::DECIMAL(16,2) AS order_total_amount
FROM (SELECT *, date_id::DATE AS day FROM order_lines WHERE date_id IS NOT NULL)
LEFT JOIN (SELECT DISTINCT holiday_date FROM holidays WHERE holiday_name IS NOT NULL)
    ON holiday_date = day
GROUP BY ALL
