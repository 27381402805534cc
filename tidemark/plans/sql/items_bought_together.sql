WITH basket AS (
  SELECT DISTINCT user_id, (ts + 28800) // 86400 AS day, item_id FROM user_behavior WHERE behavior = 'buy'
), pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS baskets
  FROM basket a JOIN basket b ON a.user_id = b.user_id AND a.day = b.day AND a.item_id <> b.item_id
  GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY baskets DESC, other_item_id) AS rank, other_item_id, baskets
FROM pairs QUALIFY rank <= 5
