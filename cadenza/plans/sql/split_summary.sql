-- Size of each period.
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
SELECT p.part, coalesce(s.plays, 0) AS plays, coalesce(s.users, 0) AS users,
       coalesce(s.tracks, 0) AS tracks, coalesce(s.null_time_plays, 0) AS null_time_plays,
       s.first_day, s.last_day
FROM (VALUES ('train'), ('labels'), ('holdout')) p(part)
LEFT JOIN (
    SELECT part, count(*) AS plays, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS tracks,
           count(*) FILTER (WHERE started_at IS NULL) AS null_time_plays,
           min(CAST(started_at AS DATE)) AS first_day, max(CAST(started_at AS DATE)) AS last_day
    FROM split GROUP BY part) s USING (part)
