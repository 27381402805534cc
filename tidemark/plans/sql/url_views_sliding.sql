-- Requests per exact URL in every ten-minute window sliding by ten seconds.
WITH t AS (SELECT line_id, string_split(line, ' ') AS p FROM access_log),
v AS (SELECT p[7] AS url, CASE WHEN len(p) >= 7 AND regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                          THEN epoch(try_strptime(p[4], '%d/%m/%Y:%H:%M:%S')) END AS s FROM t),
w AS (SELECT url, (CAST(floor(s / 10.0) AS BIGINT) + i) * 10 AS we FROM v, range(1, 61) AS r(i) WHERE s IS NOT NULL)
SELECT url, make_timestamp(we * 1000000) AS window_end, count(*) AS views FROM w GROUP BY url, we
