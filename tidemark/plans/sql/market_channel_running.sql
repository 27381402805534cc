-- Running daily count per behaviour and channel after every kept event, in seq order.
WITH k AS (SELECT seq, CAST(floor(ts_ms / 86400000.0) AS BIGINT) AS d, behavior, channel FROM market_log
           WHERE behavior IS NOT NULL AND channel IS NOT NULL AND behavior <> 'uninstall')
SELECT seq, make_timestamp(d * 86400 * 1000000) AS window_start, make_timestamp((d + 1) * 86400 * 1000000) AS window_end,
       behavior, channel,
       count(*) OVER (PARTITION BY d, behavior, channel ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM k
