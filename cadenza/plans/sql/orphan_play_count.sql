-- Plays whose track is not clean.
WITH clean_tracks AS (
    SELECT track_id AS item_id, albums, artists, genres
    FROM tracks
    WHERE genres IS NOT NULL AND len(genres) > 0),
raw_distinct AS (
    SELECT DISTINCT user_id, track_id, track_seq, started_at FROM interactions)
SELECT count(*) AS plays,
       count(*) FILTER (WHERE c.item_id IS NULL) AS orphan_plays,
       count(DISTINCT r.track_id) FILTER (WHERE c.item_id IS NULL) AS orphan_tracks
FROM raw_distinct r LEFT JOIN clean_tracks c ON c.item_id = r.track_id
WHERE r.track_id IS NOT NULL
