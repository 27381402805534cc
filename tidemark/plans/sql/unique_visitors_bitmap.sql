-- Distinct bitmap offsets per tumbling hour; offset = (h * 61 + code) over the id's decimal text, low 29 bits.
WITH v AS (
  SELECT (CAST(floor(ts / 3600.0) AS BIGINT) + 1) * 3600 AS we,
         list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)),
                     lambda h, c: (h * 61 + c) % 536870912, CAST(0 AS BIGINT)) AS bit
  FROM user_behavior WHERE behavior = 'pv')
SELECT make_timestamp(we * 1000000) AS window_end, count(DISTINCT bit) AS visitors FROM v GROUP BY we
