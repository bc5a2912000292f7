-- User features for the ranker.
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
    FROM clean_plays),
train AS (SELECT * FROM split WHERE part = 'train'),
active AS (SELECT user_id FROM train GROUP BY user_id HAVING count(*) >= 5),
capped AS (
    SELECT user_id, item_id, track_seq, started_at FROM (
        SELECT t.*, row_number() OVER (PARTITION BY user_id
                                       ORDER BY started_at DESC, track_seq DESC) AS rn
        FROM train t WHERE user_id IN (SELECT user_id FROM active))
    WHERE rn <= 100),
user_dict AS (
    SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_code
    FROM (SELECT DISTINCT user_id FROM clean_plays)),
item_dict AS (
    SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS INTEGER) AS item_code
    FROM clean_tracks),
history AS (
    SELECT c.user_id, c.item_id, c.track_seq, c.started_at, u.user_code, i.item_code
    FROM capped c JOIN user_dict u USING (user_id) JOIN item_dict i USING (item_id)),
latest AS (SELECT max(started_at) AS m FROM history),
activity AS (
    SELECT user_id, count(*) AS plays, count(DISTINCT item_id) AS unique_tracks,
           min(started_at) AS first_play, max(started_at) AS last_play,
           CAST(floor((epoch((SELECT m FROM latest)) - epoch(min(started_at))) / 86400) AS INTEGER) AS lifetime_days,
           CAST(floor((epoch((SELECT m FROM latest)) - epoch(max(started_at))) / 86400) AS INTEGER) AS days_since_last,
           count(*) / count(DISTINCT item_id) AS replay_rate,
           count(*) FILTER (WHERE started_at >= (SELECT m FROM latest) - INTERVAL 7 DAY) AS last_7d,
           count(*) FILTER (WHERE started_at >= (SELECT m FROM latest) - INTERVAL 30 DAY) AS last_30d
    FROM history GROUP BY user_id),
genre_counts AS (
    SELECT h.user_id, g.genre_id, count(*) AS plays
    FROM history h JOIN (SELECT DISTINCT item_id, unnest(genres) AS genre_id FROM clean_tracks) g USING (item_id)
    WHERE g.genre_id IS NOT NULL GROUP BY h.user_id, g.genre_id),
vocab AS (
    SELECT count(DISTINCT g) AS n FROM (SELECT unnest(genres) AS g FROM clean_tracks) WHERE g IS NOT NULL),
top3 AS (
    SELECT user_id,
           max(genre_id) FILTER (WHERE r = 1) AS top_genre_1,
           max(genre_id) FILTER (WHERE r = 2) AS top_genre_2,
           max(genre_id) FILTER (WHERE r = 3) AS top_genre_3
    FROM (SELECT user_id, genre_id, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, genre_id) AS r
          FROM genre_counts) GROUP BY user_id),
artist_counts AS (
    SELECT u.user_id, count(DISTINCT a.artist_id) AS artists
    FROM (SELECT DISTINCT user_id FROM history) u
    LEFT JOIN (SELECT DISTINCT user_id, item_id FROM history) p USING (user_id)
    LEFT JOIN (SELECT item_id, unnest(artists) AS artist_id FROM clean_tracks) a USING (item_id)
    GROUP BY u.user_id)
SELECT a.user_id, a.plays AS user_total_listens, a.unique_tracks AS user_unique_tracks,
       t.top_genre_1, t.top_genre_2, t.top_genre_3,
       coalesce(g.genres / (SELECT n FROM vocab), 0.0) AS genre_ratio,
       a.last_7d AS user_listens_last_7d, a.last_30d AS user_listens_last_30d,
       a.lifetime_days AS user_lifetime_days, a.days_since_last AS user_days_since_last_listen,
       coalesce(ar.artists, 0) AS user_unique_artists, a.replay_rate AS user_replay_rate
FROM activity a
LEFT JOIN top3 t USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS genres FROM genre_counts GROUP BY user_id) g USING (user_id)
LEFT JOIN artist_counts ar USING (user_id)
