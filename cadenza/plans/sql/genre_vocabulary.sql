-- Genres with track counts.
WITH clean_tracks AS (
    SELECT track_id AS item_id, albums, artists, genres
    FROM tracks
    WHERE genres IS NOT NULL AND len(genres) > 0)
SELECT genre_id, count(*) AS tracks
FROM (SELECT DISTINCT item_id, unnest(genres) AS genre_id FROM clean_tracks)
WHERE genre_id IS NOT NULL GROUP BY genre_id
