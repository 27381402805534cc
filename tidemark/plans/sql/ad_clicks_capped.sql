-- The first 100 clicks per user, ad and UTC+8 day in (ts, seq) order.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE)
                                        ORDER BY ts, seq) AS n FROM ad_click_log)
SELECT user_id, ad_id, province, city, ts, seq FROM r WHERE n <= 100
