SELECT dt::VARCHAR AS dt, common.vc AS version_code, count(DISTINCT common.mid) AS device_count,
       count(start) AS start_count,
       (sum(start.loading_time) // count(start.loading_time))::BIGINT AS avg_loading_ms,
       count(err) AS error_count,
       ((20000 * count(DISTINCT common.mid) FILTER (err IS NOT NULL) + device_count)
           // nullif(2 * device_count, 0) * 0.01)::DECIMAL(16,2) AS error_device_rate
FROM app_log
GROUP BY dt, common.vc
