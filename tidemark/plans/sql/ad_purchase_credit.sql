-- Purchases by the ad that their buyer clicked last before them, among the first 100 clicks per user, ad and UTC+8 day.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, (ts + 28800) // 86400 ORDER BY ts, seq) AS n FROM ad_click_log),
k AS (SELECT user_id, ad_id, ts, seq FROM r WHERE n <= 100),
last AS (SELECT user_id, ts, arg_max(ad_id, seq) AS ad_id FROM k GROUP BY user_id, ts),
p AS (SELECT DISTINCT user_id, item_id, ts FROM user_behavior WHERE behavior = 'buy'),
c AS (SELECT p.user_id, last.ad_id FROM p ASOF JOIN last ON p.user_id = last.user_id AND p.ts > last.ts),
credited AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM c GROUP BY ad_id)
SELECT ad_id, count(*) AS clicks, count(DISTINCT user_id) AS clickers, coalesce(any_value(purchases), 0) AS purchases, coalesce(any_value(buyers), 0) AS buyers
FROM k LEFT JOIN credited USING (ad_id) GROUP BY ad_id
