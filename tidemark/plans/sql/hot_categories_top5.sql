-- Top 5 viewed categories per one-hour window sliding by five minutes.
WITH v AS (SELECT category_id, ts FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL),
w AS (SELECT category_id, (CAST(floor(ts / 300.0) AS BIGINT) + i) * 300 AS we FROM v, range(1, 13) AS r(i)),
c AS (SELECT we, category_id, count(*) AS views FROM w GROUP BY we, category_id),
r AS (SELECT we, category_id, views, row_number() OVER (PARTITION BY we ORDER BY views DESC, category_id ASC) AS rk FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, CAST(rk AS INTEGER) AS rank, category_id, views FROM r WHERE rk <= 5
