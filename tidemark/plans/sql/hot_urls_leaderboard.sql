-- Printable top-5 URL board per sliding ten-minute window, header in epoch milliseconds.
WITH t AS (SELECT line_id, string_split(line, ' ') AS p FROM access_log),
v AS (SELECT p[7] AS url, CASE WHEN len(p) >= 7 AND regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                          THEN epoch(try_strptime(p[4], '%d/%m/%Y:%H:%M:%S')) END AS s FROM t),
w AS (SELECT url, (CAST(floor(s / 10.0) AS BIGINT) + i) * 10 AS we FROM v, range(1, 61) AS r(i) WHERE s IS NOT NULL),
c AS (SELECT url, we, count(*) AS views FROM w GROUP BY url, we),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY views DESC, url ASC) AS rk FROM c)
SELECT make_timestamp(we * 1000000) AS window_end,
       'window end:' || (we * 1000) || chr(10)
       || string_agg('NO:' || rk || chr(9) || 'URL:' || url || chr(9) || 'views:' || views, chr(10) ORDER BY rk)
       || chr(10) || repeat('=', 35) AS board
FROM r WHERE rk <= 5 GROUP BY we
