-- uses: dws_province_order_1d, report_periods
SELECT today::VARCHAR AS dt, recent_days, province_id, province_name, area_code, iso_code,
       iso_3166_2 AS iso_code_3166_2,
       sum(if(today - d.dt::DATE < recent_days, order_count_1d, 0))::BIGINT AS order_count,
       sum(if(today - d.dt::DATE < recent_days, order_total_amount_1d, 0))::DECIMAL(16,2)
           AS order_total_amount
FROM dws_province_order_1d d
JOIN report_periods ON today - d.dt::DATE BETWEEN 0 AND if(recent_days = 1, 0, 29)
GROUP BY ALL
