-- The 100 most played clean tracks.
WITH clean_tracks AS (
    SELECT track_id AS item_id, albums, artists, genres
    FROM tracks
    WHERE genres IS NOT NULL AND len(genres) > 0),
clean_plays AS (
    SELECT DISTINCT user_id, track_id AS item_id, track_seq, started_at
    FROM interactions
    WHERE track_id IN (SELECT item_id FROM clean_tracks)),
popular AS (
    SELECT item_id, listenings,
           CAST(row_number() OVER (ORDER BY listenings DESC, item_id) AS INTEGER) AS rank
    FROM (SELECT item_id, count(*) AS listenings FROM clean_plays GROUP BY item_id)
    ORDER BY listenings DESC, item_id LIMIT 100)
SELECT item_id, listenings, rank FROM popular
