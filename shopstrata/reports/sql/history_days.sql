-- The days of day-by-day statements, unless the variable report_days lists others.
SELECT unnest(coalesce(
    getvariable('report_days'),
    generate_series(DATE '2026-05-16', DATE '2026-06-20', INTERVAL 1 DAY)::DATE[]
)) AS today
