SELECT * FROM (VALUES
    ('activity_info', 8), ('activity_rule', 10), ('base_category1', 4), ('base_category2', 5),
    ('base_category3', 5), ('base_dic', 5), ('base_province', 8), ('base_region', 4),
    ('base_trademark', 5), ('cart_info', 12), ('coupon_info', 17), ('promotion_pos', 6),
    ('promotion_refer', 4), ('sku_attr_value', 8), ('sku_info', 12), ('sku_sale_attr_value', 9),
    ('spu_info', 7)
) AS listed(feed, field_count)
