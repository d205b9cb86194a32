SELECT p.dt::VARCHAR AS dt, id, name AS province_name, area_code, iso_code, iso_3166_2,
       parent_id AS region_id,
       (SELECT min(r.region_name) FROM base_region r WHERE r.dt = p.dt AND r.id = p.parent_id)
           AS region_name
FROM base_lists p
WHERE feed = 'base_province'
