-- uses: order_lines
WITH runs AS (
    SELECT is_rerun, date_id AS dt, province_id, count(DISTINCT order_id) AS order_count,
           sum(split_total_amount)::DECIMAL(16,2) AS order_total_amount
    FROM (SELECT *, unnest([false, true]) AS is_rerun FROM order_lines)
    WHERE date_id IS NOT NULL AND (is_rerun OR landed_on <= date_id::DATE)
    GROUP BY ALL
)
SELECT 'replace_day' AS mode, * EXCLUDE (is_rerun) FROM runs WHERE is_rerun
UNION
SELECT 'distinct_union', * EXCLUDE (is_rerun) FROM runs
