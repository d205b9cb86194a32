SELECT s.*, brand.name AS tm_name, leaf.name AS category3_name,
       leaf.parent_id AS category2_id, branch.name AS category2_name,
       branch.parent_id AS category1_id, trunk.name AS category1_name
FROM sku_info s
LEFT JOIN base_lists brand
    ON brand.feed = 'base_trademark' AND brand.dt = s.dt AND brand.id = s.tm_id
LEFT JOIN base_lists leaf
    ON leaf.feed = 'base_category3' AND leaf.dt = s.dt AND leaf.id = s.category3_id
LEFT JOIN base_lists branch
    ON branch.feed = 'base_category2' AND branch.dt = s.dt AND branch.id = leaf.parent_id
LEFT JOIN base_lists trunk
    ON trunk.feed = 'base_category1' AND trunk.dt = s.dt AND trunk.id = branch.parent_id
