-- uses: inserts
SELECT DISTINCT *, strftime(epoch_ms(ts * 1000), '%Y-%m-%d %H:00:00') AS window_start FROM inserts
