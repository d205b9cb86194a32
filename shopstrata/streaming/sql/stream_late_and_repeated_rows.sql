WITH marks AS (
    SELECT dt, max(max(ts)) OVER (ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM db_changes
    GROUP BY dt
)
SELECT dt::VARCHAR AS dt, feed, count(DISTINCT seq) FILTER (NOT late) AS accepted_count,
       count(*) FILTER (NOT late) - count(DISTINCT seq) FILTER (NOT late) AS repeat_count,
       count(*) FILTER (late) AS late_count
FROM (
    SELECT dt, feed, seq, coalesce(mark - ts > 3600, false) AS late
    FROM db_changes JOIN marks USING (dt)
)
GROUP BY ALL
