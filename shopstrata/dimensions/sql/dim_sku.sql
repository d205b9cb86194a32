-- uses: labelled_skus
WITH attributes AS (
    SELECT DISTINCT feed, dt, sku_id, attr_id, value_id, attr_name, value_name FROM sku_attrs
)
SELECT s.dt::VARCHAR AS dt, id, price, sku_name, sku_desc, weight,
       CASE is_sale WHEN '1' THEN true WHEN '0' THEN false END AS is_sale, spu_id,
       (SELECT spu_name FROM spu_info f WHERE f.dt = s.dt AND f.id = s.spu_id) AS spu_name,
       category3_id, category3_name, category2_id, category2_name, category1_id, category1_name,
       tm_id, tm_name,
       (SELECT list(struct_pack(attr_id, value_id, attr_name, value_name)
                    ORDER BY attr_id NULLS FIRST, value_id NULLS FIRST,
                             attr_name NULLS FIRST, value_name NULLS FIRST)
        FROM attributes a
        WHERE feed = 'sku_attr_value' AND a.dt = s.dt AND sku_id = s.id) AS sku_attr_values,
       (SELECT list({sale_attr_id: attr_id, sale_attr_value_id: value_id,
                     sale_attr_name: attr_name, sale_attr_value_name: value_name}
                    ORDER BY attr_id NULLS FIRST, value_id NULLS FIRST,
                             attr_name NULLS FIRST, value_name NULLS FIRST)
        FROM attributes a
        WHERE feed = 'sku_sale_attr_value' AND a.dt = s.dt AND sku_id = s.id
       ) AS sku_sale_attr_values,
       create_time
FROM labelled_skus s
