-- Every create row: success with the first later pay (ts, seq order) under 900 s after it, else time out.
WITH e AS (SELECT order_id, event_type, ts, seq FROM order_log WHERE event_type IN ('create', 'pay')),
n AS (SELECT c.seq AS create_seq, c.order_id, c.ts AS create_ts,
             (SELECT min(p.ts) FROM e p WHERE p.event_type = 'pay' AND p.order_id = c.order_id
                AND (p.ts > c.ts OR (p.ts = c.ts AND p.seq > c.seq))) AS np
      FROM e c WHERE c.event_type = 'create')
SELECT create_seq, order_id, create_ts, CASE WHEN np - create_ts < 900 THEN np END AS pay_ts,
       CASE WHEN np - create_ts < 900 THEN 'success' ELSE 'timeout' END AS result,
       order_id || CASE WHEN np - create_ts < 900 THEN ' is success' ELSE ' is time out' END AS msg
FROM n
