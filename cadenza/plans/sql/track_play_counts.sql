-- Plays per track id.
WITH raw_distinct AS (
    SELECT DISTINCT user_id, track_id, track_seq, started_at FROM interactions)
SELECT track_id, count(*) AS plays FROM raw_distinct
WHERE track_id IS NOT NULL GROUP BY track_id
