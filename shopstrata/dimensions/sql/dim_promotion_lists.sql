SELECT 'dim_' || feed AS table_name, dt::VARCHAR AS dt, id,
       CASE feed WHEN 'promotion_pos' THEN name END AS pos_location,
       CASE feed WHEN 'promotion_pos' THEN pos_type END AS pos_type,
       CASE feed WHEN 'promotion_pos' THEN promotion_type END AS promotion_type,
       CASE feed WHEN 'promotion_refer' THEN name END AS refer_name,
       create_time, operate_time
FROM base_lists
WHERE feed IN ('promotion_pos', 'promotion_refer')
