-- Pairs over the daily cap with their click summary.
SELECT user_id, ad_id, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS day, count(*) AS clicks,
       count(*) - 100 AS dropped, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT province) AS provinces
FROM ad_click_log GROUP BY 1, 2, 3 HAVING count(*) > 100
