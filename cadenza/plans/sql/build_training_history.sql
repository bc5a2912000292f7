-- Capped training history of active users with dense codes.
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
    FROM capped c JOIN user_dict u USING (user_id) JOIN item_dict i USING (item_id))
SELECT * FROM history
