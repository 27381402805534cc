-- Two adjacent rows of a user, both failed, less than two seconds apart.
WITH o AS (SELECT user_id, status, ts, seq,
                  lag(status) OVER w AS ps, lag(ts) OVER w AS pts, lag(seq) OVER w AS pseq
           FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, pseq AS first_seq, seq AS last_seq, pts AS first_ts, ts AS last_ts, 'login fail' AS msg
FROM o WHERE status = 'fail' AND ps = 'fail' AND ts - pts < 2
