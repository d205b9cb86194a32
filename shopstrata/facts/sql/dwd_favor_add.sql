-- uses: inserts
SELECT dt::VARCHAR AS dt, id, user_id, sku_id, left(create_time, 10) AS date_id, create_time
FROM inserts
WHERE feed = 'favor_info'
