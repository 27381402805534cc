-- Readable access-log lines split on single spaces with a strict dd/MM/yyyy:HH:mm:ss time in token 3.
WITH t AS (SELECT line_id, string_split(line, ' ') AS p FROM access_log),
v AS (SELECT line_id, p, CASE WHEN len(p) >= 7 AND regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                         THEN try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') END AS ts FROM t)
SELECT line_id, p[1] AS ip, p[2] AS user_id, CAST(ts AS TIMESTAMP) AS ts, p[6] AS method, p[7] AS url FROM v WHERE ts IS NOT NULL
