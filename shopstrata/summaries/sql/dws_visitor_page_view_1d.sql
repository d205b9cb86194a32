-- uses: dwd_page_view
SELECT dt, mid_id, brand, model, operate_system, page_id,
       sum(during_time)::BIGINT AS during_time_1d, count(*) AS view_count_1d
FROM dwd_page_view
GROUP BY ALL
