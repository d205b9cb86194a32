-- uses: login_days, history_days
SELECT today::VARCHAR AS dt,
       (SELECT count(*) FROM login_days
        WHERE day = today - 7 AND (next_day IS NULL OR next_day > today)) AS user_churn_count,
       (SELECT count(*) FROM login_days
        WHERE day = today AND previous_day <= today - 8) AS user_back_count
FROM history_days
