-- Plays per user.
WITH raw_distinct AS (
    SELECT DISTINCT user_id, track_id, track_seq, started_at FROM interactions)
SELECT user_id, count(track_id) AS plays FROM raw_distinct GROUP BY user_id
