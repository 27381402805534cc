-- Each URL's requests per sliding ten-minute window as one text, in (ts, line_id) order.
WITH t AS (SELECT line_id, string_split(line, ' ') AS p FROM access_log),
v AS (SELECT line_id, p[1] AS ip, p[2] AS user_id, p[6] AS method, p[7] AS url,
             CASE WHEN len(p) >= 7 AND regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN CAST(epoch(try_strptime(p[4], '%d/%m/%Y:%H:%M:%S')) AS BIGINT) END AS s FROM t),
w AS (SELECT v.*, (CAST(floor(s / 10.0) AS BIGINT) + i) * 10 AS we FROM v, range(1, 61) AS r(i) WHERE s IS NOT NULL)
SELECT url, make_timestamp(we * 1000000) AS window_end, count(*) AS n_requests,
       url || ':' || string_agg('ApachelogEvent(' || ip || ',' || user_id || ',' || (s * 1000) || ',' || method || ',' || url || ')',
                                ',' ORDER BY s, line_id) AS requests
FROM w GROUP BY url, we
