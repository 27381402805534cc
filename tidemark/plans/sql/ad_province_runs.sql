-- Runs of consecutive five-second window ends with equal capped-click count per province.
WITH r AS (SELECT province, ts, row_number() OVER (PARTITION BY user_id, ad_id, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE)
                                                   ORDER BY ts, seq) AS n FROM ad_click_log),
k AS (SELECT province, ts FROM r WHERE n <= 100),
w AS (SELECT province, (CAST(floor(ts / 5.0) AS BIGINT) + i) * 5 AS we FROM k, range(1, 17281) AS g(i)),
c AS (SELECT province, we, count(*) AS clicks FROM w GROUP BY we, province),
g AS (SELECT province, we, clicks, we - 5 * row_number() OVER (PARTITION BY province, clicks ORDER BY we) AS grp FROM c)
SELECT province, make_timestamp(min(we) * 1000000) AS first_window_end, make_timestamp(max(we) * 1000000) AS last_window_end,
       count(*) AS windows, clicks
FROM g GROUP BY province, clicks, grp
