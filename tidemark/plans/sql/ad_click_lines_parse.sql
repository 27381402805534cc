-- Valid five-field ad-click lines of the topic.
WITH t AS (SELECT line_id, string_split(value, ',') AS f FROM topic_lines WHERE topic = 'ad_click')
SELECT line_id, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS ad_id, f[3] AS province, f[4] AS city,
       CAST(f[5] AS BIGINT) AS ts
FROM t
WHERE len(f) = 5
  AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) >= 946684800 AND TRY_CAST(f[5] AS BIGINT) < 4102444800
