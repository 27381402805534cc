-- First arrival of every distinct behaviour record.
SELECT user_id, item_id, category_id, behavior, ts, min(seq) AS seq
FROM user_behavior GROUP BY user_id, item_id, category_id, behavior, ts
