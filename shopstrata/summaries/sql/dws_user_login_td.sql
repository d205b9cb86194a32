-- uses: dwd_user_login, report_day
SELECT today::VARCHAR AS dt, user_id, max(l.dt) AS login_date_last, min(l.dt) AS login_date_first,
       count(*) AS login_count_td
FROM dwd_user_login l
JOIN report_day ON l.dt::DATE <= today
GROUP BY ALL
