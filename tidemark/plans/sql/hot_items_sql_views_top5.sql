-- Top 5 viewed items per sliding hour window with their counts.
WITH v AS (SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, (CAST(floor(ts / 300.0) AS BIGINT) + i) * 300 AS we FROM v, range(1, 13) AS r(i)),
c AS (SELECT we, item_id, count(*) AS cnt FROM w GROUP BY we, item_id),
r AS (SELECT we, item_id, cnt, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, item_id ASC) AS rk FROM c)
SELECT item_id, make_timestamp(we * 1000000) AS window_end, cnt, CAST(rk AS INTEGER) AS row_num FROM r WHERE rk <= 5
