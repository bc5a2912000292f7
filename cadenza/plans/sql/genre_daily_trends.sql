-- Daily genre plays with a seven-row moving average.
WITH clean_tracks AS (
    SELECT track_id AS item_id, albums, artists, genres
    FROM tracks
    WHERE genres IS NOT NULL AND len(genres) > 0),
clean_plays AS (
    SELECT DISTINCT user_id, track_id AS item_id, track_seq, started_at
    FROM interactions
    WHERE track_id IN (SELECT item_id FROM clean_tracks))
SELECT genre_id, day, plays,
       avg(plays) OVER (PARTITION BY genre_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d
FROM (
    SELECT g.genre_id, CAST(p.started_at AS DATE) AS day, count(*) AS plays
    FROM clean_plays p
    JOIN (SELECT DISTINCT item_id, unnest(genres) AS genre_id FROM clean_tracks) g USING (item_id)
    WHERE p.started_at IS NOT NULL AND g.genre_id IS NOT NULL
    GROUP BY g.genre_id, CAST(p.started_at AS DATE))
