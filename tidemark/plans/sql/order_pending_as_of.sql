-- State of every create as known at the log's latest event time.
WITH a AS (SELECT max(ts) AS as_of FROM order_log),
s AS (SELECT o.* FROM order_log o, a WHERE o.ts <= a.as_of),
c AS (SELECT DISTINCT order_id, ts FROM s WHERE event_type = 'create'),
p AS (SELECT DISTINCT order_id, ts FROM s WHERE event_type = 'pay')
SELECT c.order_id, c.ts AS create_ts, c.ts + 900 AS deadline_ts,
       CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.order_id = c.order_id AND p.ts BETWEEN c.ts AND c.ts + 900) THEN 'paid'
            WHEN c.ts + 900 < a.as_of THEN 'timeout' ELSE 'pending' END AS state
FROM c, a
