WITH dates AS (
    SELECT d::DATE AS d,
           (SELECT min(holiday_name) FROM holidays WHERE holiday_date = d::DATE) AS holiday_id
    FROM generate_series(DATE '2026-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS series(d)
)
SELECT d::VARCHAR AS date_id, week(d)::VARCHAR AS week_id, isodow(d)::VARCHAR AS week_day,
       day(d)::VARCHAR AS day, month(d)::VARCHAR AS month, quarter(d)::VARCHAR AS quarter,
       year(d)::VARCHAR AS year,
       CASE WHEN isodow(d) > 5 OR holiday_id IS NOT NULL THEN '0' ELSE '1' END AS is_workday,
       holiday_id
FROM dates
