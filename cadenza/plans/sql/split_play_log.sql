-- Clean plays with their period.
WITH clean_tracks AS (
    SELECT track_id AS item_id, albums, artists, genres
    FROM tracks
    WHERE genres IS NOT NULL AND len(genres) > 0),
clean_plays AS (
    SELECT DISTINCT user_id, track_id AS item_id, track_seq, started_at
    FROM interactions
    WHERE track_id IN (SELECT item_id FROM clean_tracks)),
split AS (
    SELECT *, CASE WHEN started_at < TIMESTAMP '2022-12-17' THEN 'train'
                   WHEN started_at < TIMESTAMP '2022-12-24' THEN 'labels'
                   ELSE 'holdout' END AS part
    FROM clean_plays)
SELECT user_id, item_id, track_seq, started_at, part FROM split
