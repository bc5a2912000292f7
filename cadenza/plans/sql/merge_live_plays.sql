-- Clean plays of the log, followed by the live plays of clean tracks.
WITH clean_tracks AS (
    SELECT track_id AS item_id FROM tracks WHERE genres IS NOT NULL AND len(genres) > 0),
last AS (SELECT user_id, max(track_seq) AS n FROM interactions GROUP BY user_id),
live AS (
    SELECT user_id, item_id, received_at, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS pos
    FROM (SELECT DISTINCT seq, user_id, item_id, received_at FROM live_plays))
SELECT DISTINCT user_id, track_id AS item_id, track_seq, started_at, 'log' AS source
FROM interactions WHERE track_id IN (SELECT item_id FROM clean_tracks)
UNION ALL
SELECT l.user_id, l.item_id, CAST(coalesce(n, 0) + pos AS INTEGER), date_trunc('day', received_at), 'live'
FROM live l LEFT JOIN last USING (user_id)
WHERE item_id IN (SELECT item_id FROM clean_tracks)
