WITH listed AS (
  SELECT DISTINCT lower(trim(province, ' ')) AS province, lower(trim(city, ' ')) AS city FROM province_cities
), clicks AS (
  SELECT ad_id, make_date(1970, 1, 1) + CAST((ts + 28800) // 86400 AS INTEGER) AS day,
         lower(trim(province, ' ')) AS province, coalesce(lower(trim(city, ' ')), '') AS city
  FROM ad_click_log
), judged AS (
  SELECT ad_id, day, city = '' AS no_city,
         city <> '' AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.province = c.province AND l.city = c.city) AS unusual
  FROM clicks c
)
SELECT ad_id, day, count(*) AS clicks, count(*) FILTER (WHERE no_city) AS no_city, count(*) FILTER (WHERE unusual) AS unusual_city
FROM judged GROUP BY ad_id, day HAVING count(*) FILTER (WHERE no_city OR unusual) > 0
