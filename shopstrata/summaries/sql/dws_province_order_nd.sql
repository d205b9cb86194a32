-- uses: dws_province_order_1d, report_day
SELECT today::VARCHAR AS dt, province_id, province_name, area_code, iso_code, iso_3166_2,
       sum(if(d.dt::DATE > today - 7, order_count_1d, 0))::BIGINT AS order_count_7d,
       sum(if(d.dt::DATE > today - 7, COLUMNS('(.*_amount)_1d'), 0))::DECIMAL(16,2) AS "\1_7d",
       sum(order_count_1d)::BIGINT AS order_count_30d,
       sum(COLUMNS('(.*_amount)_1d'))::DECIMAL(16,2) AS "\1_30d"
FROM dws_province_order_1d d
JOIN report_day ON d.dt::DATE BETWEEN today - 29 AND today
GROUP BY ALL
