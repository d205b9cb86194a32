-- uses: dwd_log_displays, dwd_page_view
WITH counts AS (
    SELECT dt, pos_id, count(*) FILTER (NOT clicked) AS display_count,
           count(*) FILTER (clicked) AS click_count,
           count(DISTINCT mid_id) FILTER (clicked) AS click_visitor_count
    FROM (
        SELECT dt, pos_id, mid_id, false AS clicked FROM dwd_log_displays
        UNION ALL SELECT dt, from_pos_id, mid_id, true FROM dwd_page_view
    )
    WHERE pos_id IS NOT NULL
    GROUP BY ALL
)
SELECT c.dt, pos_id, name AS pos_location, promotion_type, display_count, click_count,
       click_visitor_count,
       ((20000 * click_count + display_count) // nullif(2 * display_count, 0) * 0.01)
           ::DECIMAL(16,2) AS click_rate
FROM counts c
LEFT JOIN base_lists p ON feed = 'promotion_pos' AND p.dt = c.dt::DATE AND p.id = pos_id
