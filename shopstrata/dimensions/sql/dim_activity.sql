-- uses: dictionary
SELECT r.dt::VARCHAR AS dt, r.id AS activity_rule_id, a.id AS activity_id, a.name AS activity_name,
       r.type_code AS activity_type_code,
       (SELECT meaning FROM dictionary
        WHERE listed_on = r.dt AND code_group = '31' AND code = r.type_code) AS activity_type_name,
       a.description AS activity_desc, a.start_time, a.end_time, a.create_time,
       r.condition_amount, r.condition_num, r.benefit_amount, r.benefit_discount,
       MAP {'3101': '满' || r.condition_amount || '元减' || r.benefit_amount || '元',
            '3102': '满' || r.condition_num || '件打' || r.benefit_discount || '折',
            '3103': '打' || r.benefit_discount || '折'}[r.type_code] AS benefit_rule,
       r.benefit_level
FROM promotions r
LEFT JOIN promotions a ON a.feed = 'activity_info' AND a.dt = r.dt AND a.id = r.activity_id
WHERE r.feed = 'activity_rule'
