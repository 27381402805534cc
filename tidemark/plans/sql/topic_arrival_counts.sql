-- Messages and malformed messages per topic and arrival minute.
WITH t AS (SELECT topic, epoch_us(arrived_at) AS us, string_split(value, ',') AS f FROM topic_lines),
b AS (SELECT topic, us,
        CASE topic
          WHEN 'user_behavior' THEN NOT (len(f) = 5
            AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
            AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
            AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
            AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) >= 946684800 AND TRY_CAST(f[5] AS BIGINT) < 4102444800)
          WHEN 'ad_click' THEN NOT (len(f) = 5
            AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
            AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
            AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) >= 946684800 AND TRY_CAST(f[5] AS BIGINT) < 4102444800)
          WHEN 'login' THEN NOT (len(f) = 4
            AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
            AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) >= 946684800 AND TRY_CAST(f[4] AS BIGINT) < 4102444800)
          WHEN 'order' THEN NOT (len(f) = 4
            AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
            AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) >= 946684800 AND TRY_CAST(f[4] AS BIGINT) < 4102444800)
          ELSE TRUE END AS bad
      FROM t)
SELECT make_timestamp((CAST(floor(us / 60000000.0) AS BIGINT) + 1) * 60000000) AS window_end, topic,
       count(*) AS messages, count(*) FILTER (WHERE coalesce(bad, TRUE)) AS bad_messages
FROM b GROUP BY 1, 2
