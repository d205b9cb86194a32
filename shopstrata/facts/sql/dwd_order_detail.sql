-- uses: order_lines
SELECT * EXCLUDE (landed_on) FROM order_lines
