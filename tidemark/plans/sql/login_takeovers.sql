-- First successes from an address, after two failures there and an earlier success elsewhere.
WITH l AS (SELECT *, (ts, seq) AS place FROM login_log WHERE status IN ('fail', 'success') AND ip <> ''),
s AS (SELECT user_id, ip, min(place) AS place, arg_min(ts, place) AS success_ts FROM l WHERE status = 'success' GROUP BY ALL)
SELECT s.user_id, s.ip, min(f.ts) AS first_fail_ts, success_ts, count(*) AS fails
FROM s JOIN l f ON f.user_id = s.user_id AND f.ip = s.ip AND f.status = 'fail' AND f.place < s.place
WHERE EXISTS (SELECT 1 FROM s o WHERE o.user_id = s.user_id AND o.ip <> s.ip AND o.place < s.place)
GROUP BY s.user_id, s.ip, success_ts HAVING count(*) >= 2
