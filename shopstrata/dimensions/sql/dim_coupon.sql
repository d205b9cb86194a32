-- uses: dictionary
SELECT c.dt::VARCHAR AS dt, id, name AS coupon_name, type_code AS coupon_type_code,
       (SELECT meaning FROM dictionary
        WHERE listed_on = c.dt AND code_group = '32' AND code = type_code) AS coupon_type_name,
       condition_amount, condition_num, activity_id, benefit_amount, benefit_discount,
       MAP {'3201': '满' || condition_amount || '元减' || benefit_amount || '元',
            '3202': '满' || condition_num || '件打' || benefit_discount || '折',
            '3203': '减' || benefit_amount || '元'}[type_code] AS benefit_rule,
       create_time, range_type AS range_type_code,
       (SELECT meaning FROM dictionary
        WHERE listed_on = c.dt AND code_group = '33' AND code = range_type) AS range_type_name,
       limit_num, taken_count, start_time, end_time, operate_time, expire_time
FROM promotions c
WHERE feed = 'coupon_info'
