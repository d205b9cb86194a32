-- uses: dwd_page_view
SELECT dt, session_id, mid_id, brand, model, operate_system, version_code, channel,
       sum(during_time)::BIGINT AS during_time_1d, count(*) AS page_count_1d
FROM dwd_page_view
GROUP BY ALL
