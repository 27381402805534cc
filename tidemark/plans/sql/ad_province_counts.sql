-- Capped clicks per exact province in every one-day window sliding by five seconds (17,280 windows per click).
WITH r AS (SELECT province, ts, row_number() OVER (PARTITION BY user_id, ad_id, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE)
                                                   ORDER BY ts, seq) AS n FROM ad_click_log),
k AS (SELECT province, ts FROM r WHERE n <= 100),
w AS (SELECT province, (CAST(floor(ts / 5.0) AS BIGINT) + i) * 5 AS we FROM k, range(1, 17281) AS g(i))
SELECT make_timestamp(we * 1000000) AS window_end, province, count(*) AS clicks FROM w GROUP BY we, province
