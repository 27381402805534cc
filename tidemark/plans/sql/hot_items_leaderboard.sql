-- Printable top-5 board per sliding hour window.
WITH v AS (SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, (CAST(floor(ts / 300.0) AS BIGINT) + i) * 300 AS we FROM v, range(1, 13) AS r(i)),
c AS (SELECT we, item_id, count(*) AS views FROM w GROUP BY we, item_id),
r AS (SELECT we, item_id, views, row_number() OVER (PARTITION BY we ORDER BY views DESC, item_id ASC) AS rk FROM c)
SELECT make_timestamp(we * 1000000) AS window_end,
       'window end:' || strftime(make_timestamp(we * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('NO:' || rk || chr(9) || 'item:' || item_id || chr(9) || 'views:' || views, chr(10) ORDER BY rk)
       || chr(10) || repeat('=', 35) AS board
FROM r WHERE rk <= 5 GROUP BY we
