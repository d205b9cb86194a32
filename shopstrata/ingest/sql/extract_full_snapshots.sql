WITH fields AS (
    SELECT dt, 'sku_info' AS feed,
           [id, spu_id, price::VARCHAR, sku_name, sku_desc, weight::VARCHAR, tm_id, category3_id,
            sku_default_img, is_sale, create_time, operate_time] AS texts
    FROM sku_info
    UNION ALL
    SELECT dt, 'spu_info', [id, spu_name, description, category3_id, tm_id, create_time, operate_time]
    FROM spu_info
    UNION ALL
    SELECT dt, 'cart_info',
           [id, user_id, sku_id, cart_price::VARCHAR, sku_num::VARCHAR, img_url, sku_name,
            is_checked, create_time, operate_time, is_ordered, order_time]
    FROM cart_info
    UNION ALL
    SELECT dt, 'base_region', [id, region_name, create_time, operate_time] FROM base_region
    UNION ALL
    SELECT dt, feed, CASE feed
        WHEN 'sku_attr_value' THEN [id, attr_id, value_id, sku_id]
        ELSE [id, sku_id, spu_id, value_id, attr_id]
    END || [attr_name, value_name, create_time, operate_time]
    FROM sku_attrs
    UNION ALL
    SELECT dt, feed, [id, name] || CASE
        WHEN feed IN ('base_category2', 'base_category3', 'base_dic') THEN [parent_id]
        WHEN feed = 'base_province' THEN [parent_id, area_code, iso_code, iso_3166_2]
        WHEN feed = 'base_trademark' THEN [logo_url]
        WHEN feed = 'promotion_pos' THEN [pos_type, promotion_type]
        ELSE []
    END || [create_time, operate_time]
    FROM base_lists
    UNION ALL
    SELECT dt::DATE, feed, CASE feed
        WHEN 'coupon_info' THEN
            [id, name, type_code, condition_amount, condition_num, activity_id, benefit_amount,
             benefit_discount, create_time, range_type, limit_num, taken_count, start_time, end_time,
             operate_time, expire_time, description]
        WHEN 'activity_info' THEN
            [id, name, type_code, description, start_time, end_time, create_time, operate_time]
        ELSE [id, activity_id, type_code, condition_amount, condition_num, benefit_amount,
              benefit_discount, benefit_level, create_time, operate_time]
    END
    FROM (SELECT COLUMNS(*)::VARCHAR FROM promotions)
)
SELECT feed, dt::VARCHAR AS dt,
       array_to_string([translate(coalesce(t, ''), e'\t\r\n', '   ') FOR t IN texts], e'\t') AS line
FROM fields
WHERE dt = DATE '2026-06-19'
