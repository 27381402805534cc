-- The 101st click of each user, ad and UTC+8 day.
WITH r AS (SELECT *, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS day FROM ad_click_log),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY ts, seq) AS k FROM r)
SELECT user_id, ad_id, day, seq, ts, user_id || ' click ' || ad_id || ' over 100 times' AS msg FROM n WHERE k = 101
