-- Daily totals per behaviour and channel without uninstalls.
WITH k AS (SELECT CAST(floor(ts_ms / 86400000.0) AS BIGINT) AS d, behavior, channel FROM market_log
           WHERE behavior IS NOT NULL AND channel IS NOT NULL AND behavior <> 'uninstall')
SELECT make_timestamp(d * 86400 * 1000000) AS window_start, make_timestamp((d + 1) * 86400 * 1000000) AS window_end,
       behavior, channel, count(*) AS count
FROM k GROUP BY d, behavior, channel
