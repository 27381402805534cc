-- Valid four-field login lines of the topic.
WITH t AS (SELECT line_id, string_split(value, ',') AS f FROM topic_lines WHERE topic = 'login')
SELECT line_id, CAST(f[1] AS BIGINT) AS user_id, f[2] AS ip, f[3] AS status, CAST(f[4] AS BIGINT) AS ts
FROM t
WHERE len(f) = 4
  AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) >= 946684800 AND TRY_CAST(f[4] AS BIGINT) < 4102444800
