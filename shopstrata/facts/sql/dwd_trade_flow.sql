-- uses: order_milestones
SELECT * EXCLUDE (placed_on, finished_on), coalesce(finish_date_id, '9999-12-31') AS dt
FROM order_milestones
