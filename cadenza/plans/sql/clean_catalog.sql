-- Tracks with a non-empty genre list, track_id renamed to item_id.
WITH clean_tracks AS (
    SELECT track_id AS item_id, albums, artists, genres
    FROM tracks
    WHERE genres IS NOT NULL AND len(genres) > 0)
SELECT item_id, albums, artists, genres FROM clean_tracks
