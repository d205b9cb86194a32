-- uses: dwd_user_login
SELECT user_id, day, min(day) OVER mine AS first_day, lag(day) OVER mine AS previous_day,
       lead(day) OVER mine AS next_day
FROM (SELECT DISTINCT user_id, dt::DATE AS day FROM dwd_user_login)
WINDOW mine AS (PARTITION BY user_id ORDER BY day)
