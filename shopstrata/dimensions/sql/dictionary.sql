SELECT dt AS listed_on, parent_id AS code_group, id AS code, name AS meaning
FROM base_lists
WHERE feed = 'base_dic'
