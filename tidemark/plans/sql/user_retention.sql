-- Users by the UTC+8 day of their first row, and how many have rows on each day since.
WITH a AS (SELECT user_id, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS day FROM user_behavior),
f AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY user_id),
n AS (SELECT cohort_day, count(*) AS users FROM f GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INT) AS days_later, users, count(DISTINCT user_id) AS active
FROM a JOIN f USING (user_id) JOIN n USING (cohort_day) GROUP BY ALL
