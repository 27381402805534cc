-- Users of each item by their first view, first cart since then, and a purchase since that.
WITH v AS (SELECT user_id, item_id, min(ts) AS v FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT v.user_id, v.item_id, min(b.ts) AS c FROM v LEFT JOIN user_behavior b
      ON b.user_id = v.user_id AND b.item_id = v.item_id AND b.behavior = 'cart' AND b.ts >= v.v GROUP BY ALL)
SELECT item_id, count(*) AS viewers, count(c) AS carters,
       count(*) FILTER (EXISTS (SELECT 1 FROM user_behavior b WHERE b.user_id = c.user_id AND b.item_id = c.item_id
                                AND b.behavior = 'buy' AND b.ts >= c.c)) AS buyers
FROM c GROUP BY item_id
