-- uses: dws_user_cart_add_1d
SELECT dt, user_id, cart_add_count_1d AS cart_add_count, cart_add_num_1d AS cart_add_num,
       if(dt < '2026-06-19', 1, 2) AS export_no
FROM dws_user_cart_add_1d
WHERE user_id IS NOT NULL
