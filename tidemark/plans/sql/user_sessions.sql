WITH marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS begins
  FROM user_behavior
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts, begins DESC ROWS UNBOUNDED PRECEDING) AS visit
  FROM marked
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events, count(DISTINCT item_id) AS items,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, visit
