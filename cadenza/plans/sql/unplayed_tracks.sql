-- Clean tracks never played.
WITH clean_tracks AS (
    SELECT track_id AS item_id, albums, artists, genres
    FROM tracks
    WHERE genres IS NOT NULL AND len(genres) > 0)
SELECT item_id FROM clean_tracks
WHERE item_id NOT IN (SELECT track_id FROM interactions WHERE track_id IS NOT NULL)
