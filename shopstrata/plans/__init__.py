"""Pipeline orchestration: layer jobs, the daily run and backfills."""
