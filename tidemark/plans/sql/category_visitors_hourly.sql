-- Views and exact distinct viewers per category and tumbling hour.
SELECT make_timestamp((CAST(floor(ts / 3600.0) AS BIGINT) + 1) * 3600 * 1000000) AS window_end, category_id,
       count(*) AS views, count(DISTINCT user_id) AS visitors
FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY 1, 2
