-- Rows per item in every hopping hour window, every behaviour counted.
WITH w AS (SELECT item_id, (CAST(floor(ts / 300.0) AS BIGINT) + i) * 300 AS we FROM user_behavior, range(1, 13) AS r(i))
SELECT item_id, make_timestamp(we * 1000000) AS window_end, count(*) AS cnt FROM w GROUP BY we, item_id
