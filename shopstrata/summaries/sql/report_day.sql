-- The day of one-day statements, unless the variable report_days lists others.
SELECT unnest(coalesce(getvariable('report_days'), [DATE '2026-06-19'])) AS today
