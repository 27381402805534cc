-- Paid and timed-out distinct creates per hour of creation.
WITH c AS (SELECT DISTINCT order_id, ts FROM order_log WHERE event_type = 'create'),
p AS (SELECT DISTINCT order_id, ts FROM order_log WHERE event_type = 'pay'),
j AS (SELECT c.ts, EXISTS (SELECT 1 FROM p WHERE p.order_id = c.order_id AND p.ts BETWEEN c.ts AND c.ts + 900) AS paid FROM c)
SELECT make_timestamp((CAST(floor(ts / 3600.0) AS BIGINT) + 1) * 3600 * 1000000) AS window_end, count(*) AS creates,
       count(*) FILTER (WHERE paid) AS paid, count(*) FILTER (WHERE NOT paid) AS timed_out,
       CAST(count(*) FILTER (WHERE NOT paid) AS DOUBLE) / count(*) AS timeout_rate
FROM j GROUP BY 1
