-- Payments and receipts matched by tx_id.
WITH p AS (SELECT tx_id, min(order_id) AS order_id, min(ts) AS pay_ts FROM order_log
           WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '' GROUP BY tx_id),
r AS (SELECT tx_id, min(ts) AS receipt_ts, first(pay_channel ORDER BY ts, seq) AS pay_channel FROM pay_receipts GROUP BY tx_id)
SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.pay_ts, r.receipt_ts, r.pay_channel,
       CASE WHEN p.tx_id IS NOT NULL AND r.tx_id IS NOT NULL THEN 'matched' WHEN p.tx_id IS NOT NULL THEN 'pay_only'
            ELSE 'receipt_only' END AS status
FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id
