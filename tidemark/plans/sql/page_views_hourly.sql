-- Behaviour rows per tumbling hour, every behaviour counted.
SELECT make_timestamp((CAST(floor(ts / 3600.0) AS BIGINT) + 1) * 3600 * 1000000) AS window_end, count(*) AS views
FROM user_behavior GROUP BY 1
