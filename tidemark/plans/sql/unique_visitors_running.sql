-- Visitors of the current hour after each view, in seq order.
WITH v AS (SELECT user_id, seq, (CAST(floor(ts / 3600.0) AS BIGINT) + 1) * 3600 AS we FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT we, seq, CASE WHEN seq = min(seq) OVER (PARTITION BY we, user_id) THEN 1 ELSE 0 END AS first FROM v)
SELECT seq, make_timestamp(we * 1000000) AS window_end,
       sum(first) OVER (PARTITION BY we ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visitors
FROM f
