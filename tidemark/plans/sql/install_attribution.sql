WITH installs AS (
  SELECT DISTINCT user_id, ts_ms FROM market_log WHERE behavior = 'install'
), contacts AS (
  SELECT user_id, ts_ms, arg_max(channel, seq) AS channel
  FROM market_log WHERE behavior IN ('view', 'download') AND channel IS NOT NULL GROUP BY user_id, ts_ms
)
SELECT i.user_id, i.ts_ms AS install_ts_ms, c.ts_ms AS contact_ts_ms, c.channel
FROM installs i ASOF LEFT JOIN contacts c ON i.user_id = c.user_id AND i.ts_ms > c.ts_ms
