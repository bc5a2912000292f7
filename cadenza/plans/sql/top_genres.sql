-- Ten genres with most plays.
WITH clean_tracks AS (
    SELECT track_id AS item_id, albums, artists, genres
    FROM tracks
    WHERE genres IS NOT NULL AND len(genres) > 0),
clean_plays AS (
    SELECT DISTINCT user_id, track_id AS item_id, track_seq, started_at
    FROM interactions
    WHERE track_id IN (SELECT item_id FROM clean_tracks))
SELECT CAST(row_number() OVER (ORDER BY plays DESC, genre_id) AS INTEGER) AS rank,
       genre_id, name, plays
FROM (
    SELECT g.genre_id, sum(p.n) AS plays
    FROM (SELECT item_id, count(*) AS n FROM clean_plays GROUP BY item_id) p
    JOIN (SELECT DISTINCT item_id, unnest(genres) AS genre_id FROM clean_tracks) g USING (item_id)
    WHERE g.genre_id IS NOT NULL
    GROUP BY g.genre_id) t
LEFT JOIN (SELECT id AS genre_id, min(name) AS name FROM catalog_names WHERE type = 'genre' GROUP BY id)
     USING (genre_id)
ORDER BY plays DESC, genre_id LIMIT 10
