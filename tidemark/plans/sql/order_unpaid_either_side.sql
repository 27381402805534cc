-- Distinct creates without a pay of the same order in [c - 900, c + 900].
WITH c AS (SELECT DISTINCT order_id, ts FROM order_log WHERE event_type = 'create'),
p AS (SELECT DISTINCT order_id, ts FROM order_log WHERE event_type = 'pay')
SELECT order_id, ts AS create_ts, order_id || ' is time out' AS msg FROM c
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.order_id = c.order_id AND p.ts BETWEEN c.ts - 900 AND c.ts + 900)
