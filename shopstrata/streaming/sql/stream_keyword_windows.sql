SELECT strftime(epoch_ms(ts), '%Y-%m-%d %H:00:00') AS window_start,
       lower(trim(page.item, ' ')) AS keyword, count(DISTINCT seq) AS search_count,
       count(DISTINCT common.mid) AS visitor_count
FROM app_log
WHERE ts IS NOT NULL AND page.item_type = 'keyword' AND trim(page.item, ' ') != ''
GROUP BY ALL
