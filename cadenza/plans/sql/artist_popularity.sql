-- Twenty most played artists.
WITH clean_tracks AS (
    SELECT track_id AS item_id, albums, artists, genres
    FROM tracks
    WHERE genres IS NOT NULL AND len(genres) > 0),
clean_plays AS (
    SELECT DISTINCT user_id, track_id AS item_id, track_seq, started_at
    FROM interactions
    WHERE track_id IN (SELECT item_id FROM clean_tracks))
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank,
       artist_id, name, plays, listeners
FROM (
    SELECT a.artist_id, count(*) AS plays, count(DISTINCT p.user_id) AS listeners
    FROM clean_plays p
    JOIN (SELECT DISTINCT item_id, unnest(artists) AS artist_id FROM clean_tracks) a USING (item_id)
    WHERE a.artist_id IS NOT NULL
    GROUP BY a.artist_id) t
LEFT JOIN (SELECT id AS artist_id, min(name) AS name FROM catalog_names WHERE type = 'artist' GROUP BY id)
     USING (artist_id)
ORDER BY plays DESC, artist_id LIMIT 20
