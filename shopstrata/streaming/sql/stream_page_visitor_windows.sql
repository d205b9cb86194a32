-- uses: timed_views
SELECT hour_start AS window_start, page_id, count(*) AS view_count,
       count(DISTINCT mid_id) FILTER (ts = first_ts) AS first_visitor_count
FROM (SELECT *, min(ts) OVER (PARTITION BY date_id, page_id, mid_id) AS first_ts FROM timed_views)
WHERE page_id IS NOT NULL
GROUP BY ALL
