-- uses: dws_user_sku_order_1d, report_day
SELECT today::VARCHAR AS dt, COLUMNS('_(id|name)$'),
       sum(if(d.dt::DATE > today - 7, COLUMNS('(.*_(count|num))_1d'), 0))::BIGINT AS "\1_7d",
       sum(if(d.dt::DATE > today - 7, COLUMNS('(.*_amount)_1d'), 0))::DECIMAL(16,2) AS "\1_7d",
       sum(COLUMNS('(.*_(count|num))_1d'))::BIGINT AS "\1_30d",
       sum(COLUMNS('(.*_amount)_1d'))::DECIMAL(16,2) AS "\1_30d"
FROM dws_user_sku_order_1d d
JOIN report_day ON d.dt::DATE BETWEEN today - 29 AND today
GROUP BY ALL
