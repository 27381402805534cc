-- View count of every item in every one-hour window sliding by five minutes.
WITH v AS (SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, (CAST(floor(ts / 300.0) AS BIGINT) + i) * 300 AS we FROM v, range(1, 13) AS r(i))
SELECT make_timestamp(we * 1000000) AS window_end, item_id, count(*) AS views FROM w GROUP BY we, item_id
