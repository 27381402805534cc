-- Row numbers 1 to 5 of items per hopping hour window over all behaviours.
WITH w AS (SELECT item_id, (CAST(floor(ts / 300.0) AS BIGINT) + i) * 300 AS we FROM user_behavior, range(1, 13) AS r(i)),
c AS (SELECT we, item_id, count(*) AS cnt FROM w GROUP BY we, item_id),
r AS (SELECT we, item_id, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, item_id ASC) AS rk FROM c)
SELECT item_id, make_timestamp(we * 1000000) AS window_end, CAST(rk AS INTEGER) AS row_num FROM r WHERE rk <= 5
