-- Five least played tracks.
WITH clean_tracks AS (
    SELECT track_id AS item_id, albums, artists, genres
    FROM tracks
    WHERE genres IS NOT NULL AND len(genres) > 0),
clean_plays AS (
    SELECT DISTINCT user_id, track_id AS item_id, track_seq, started_at
    FROM interactions
    WHERE track_id IN (SELECT item_id FROM clean_tracks))
SELECT CAST(row_number() OVER (ORDER BY plays, item_id) AS INTEGER) AS rank, item_id, plays
FROM (SELECT item_id, count(*) AS plays FROM clean_plays GROUP BY item_id)
ORDER BY plays, item_id LIMIT 5
