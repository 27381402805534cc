-- Rows more than their feed's bound below the largest earlier (by seq) event time.
WITH u AS (SELECT 'user_behavior' AS source, ts, seq, 3 AS b FROM user_behavior
           UNION ALL SELECT 'ad_click_log', ts, seq, 3 FROM ad_click_log
           UNION ALL SELECT 'login_log', ts, seq, 3 FROM login_log
           UNION ALL SELECT 'order_log', ts, seq, 0 FROM order_log),
m AS (SELECT *, max(ts) OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM u)
SELECT source, seq, make_timestamp(ts * 1000000) AS event_ts, pm - ts AS lag_s FROM m WHERE ts < pm - b
