-- Exact distinct viewing users per tumbling hour.
SELECT make_timestamp((CAST(floor(ts / 3600.0) AS BIGINT) + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id) AS visitors
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
