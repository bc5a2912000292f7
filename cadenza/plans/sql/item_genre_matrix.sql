-- Track x genre incidence.
WITH clean_tracks AS (
    SELECT track_id AS item_id, albums, artists, genres
    FROM tracks
    WHERE genres IS NOT NULL AND len(genres) > 0)
SELECT m.item_id, m.genre_id, d.genre_code, CAST(m.value AS INTEGER) AS value
FROM (SELECT item_id, genre_id, count(*) AS value
      FROM (SELECT item_id, unnest(genres) AS genre_id FROM clean_tracks) WHERE genre_id IS NOT NULL
      GROUP BY item_id, genre_id) m
JOIN (SELECT genre_id, CAST(row_number() OVER (ORDER BY genre_id) - 1 AS INTEGER) AS genre_code
      FROM (SELECT DISTINCT unnest(genres) AS genre_id FROM clean_tracks) WHERE genre_id IS NOT NULL) d
USING (genre_id)
