-- Three adjacent rows of a user, all failed, spanning less than two seconds.
WITH o AS (SELECT user_id, status, ts, seq,
                  lag(status, 1) OVER w AS s1, lag(status, 2) OVER w AS s2, lag(ts, 2) OVER w AS fts, lag(seq, 2) OVER w AS fseq
           FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, fseq AS first_seq, seq AS last_seq, fts AS first_ts, ts AS last_ts, 'login fail' AS msg
FROM o WHERE status = 'fail' AND s1 = 'fail' AND s2 = 'fail' AND ts - fts < 2
