-- BM25 weights.
WITH clean_tracks AS (
    SELECT track_id AS item_id, albums, artists, genres
    FROM tracks
    WHERE genres IS NOT NULL AND len(genres) > 0),
tfm AS (
    SELECT item_id, genre_id, count(*) AS tf
    FROM (SELECT item_id, unnest(genres) AS genre_id FROM clean_tracks) WHERE genre_id IS NOT NULL
    GROUP BY item_id, genre_id),
lens AS (SELECT item_id, sum(tf) AS len FROM tfm GROUP BY item_id),
bstats AS (SELECT (SELECT count(*) FROM clean_tracks) AS n,
                  (SELECT sum(tf) FROM tfm) / (SELECT count(*) FROM clean_tracks) AS avg_len),
dfs AS (SELECT genre_id, count(*) AS df FROM tfm GROUP BY genre_id),
bm25 AS (
    SELECT t.item_id, t.genre_id,
           (ln(s.n) - ln(1 + d.df)) * t.tf * 2.2 / (1.2 * (0.25 + 0.75 * l.len / s.avg_len) + t.tf) AS weight
    FROM tfm t JOIN lens l USING (item_id) JOIN dfs d USING (genre_id) CROSS JOIN bstats s)
SELECT item_id, genre_id, weight FROM bm25
