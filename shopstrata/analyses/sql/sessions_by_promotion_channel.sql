WITH sessions AS (
    SELECT dt, count(*) AS views, list(page.page_id) AS pages,
           first(page.refer_id ORDER BY ts NULLS LAST, seq)
               FILTER (page.refer_id IS NOT NULL) AS refer_id
    FROM app_log WHERE page IS NOT NULL
    GROUP BY dt, common.sid
)
SELECT s.dt::VARCHAR AS dt, refer_id, c.name AS refer_name, count(*) AS session_count,
       sum(views)::BIGINT AS view_count,
       count(*) FILTER (list_contains(pages, 'good_detail')) AS product_session_count,
       count(*) FILTER (list_contains(pages, 'register')) AS register_session_count
FROM sessions s
LEFT JOIN base_lists c ON c.feed = 'promotion_refer' AND c.dt = s.dt AND c.id = refer_id
WHERE refer_id IS NOT NULL
GROUP BY ALL
