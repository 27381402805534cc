-- Requests and distinct client addresses per URL and tumbling hour.
WITH t AS (SELECT line_id, string_split(line, ' ') AS p FROM access_log),
v AS (SELECT p[1] AS ip, p[7] AS url, CASE WHEN len(p) >= 7 AND regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                          THEN epoch(try_strptime(p[4], '%d/%m/%Y:%H:%M:%S')) END AS s FROM t)
SELECT url, make_timestamp((CAST(floor(s / 3600.0) AS BIGINT) + 1) * 3600 * 1000000) AS window_end,
       count(*) AS requests, count(DISTINCT ip) AS clients
FROM v WHERE s IS NOT NULL GROUP BY 1, 2
