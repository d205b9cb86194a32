-- uses: snapshot_feeds
WITH files AS (
    SELECT feed || strftime(dt, '_%Y%m%d') AS label, count(*) AS line_count,
           count(*) FILTER (len(string_split(line, e'\t')) IS DISTINCT FROM field_count) AS bad_count
    FROM landing_lines
    JOIN snapshot_feeds USING (feed)
    GROUP BY ALL
)
SELECT label, attempt,
       if(10 * bad_count > line_count, 'cancelled', ['loaded', 'duplicate'][attempt]) AS status,
       line_count, bad_count,
       if(10 * bad_count > line_count, 0, line_count - bad_count) AS stored_count
FROM (SELECT *, unnest([1, 2]) AS attempt FROM files)
