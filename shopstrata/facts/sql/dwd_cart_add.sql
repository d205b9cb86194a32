-- uses: inserts
SELECT id, user_id, sku_id, left(create_time, 10) AS date_id, create_time, sku_num
FROM inserts
WHERE feed = 'cart_info'
