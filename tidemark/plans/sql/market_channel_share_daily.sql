-- Each channel's share of a UTC day's events per behaviour.
WITH g AS (SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, behavior, channel, count(*) AS events
           FROM market_log WHERE behavior IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2, 3)
SELECT day, behavior, channel, events, CAST(events AS DOUBLE) / sum(events) OVER (PARTITION BY day, behavior) AS share FROM g
