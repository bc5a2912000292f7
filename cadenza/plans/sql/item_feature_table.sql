-- Item features for the ranker.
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
recent_items AS (
    SELECT item_id,
           count(*) FILTER (WHERE started_at >= (SELECT m FROM latest) - INTERVAL 7 DAY) AS weekly_listenings,
           count(*) AS monthly_listenings
    FROM history WHERE started_at >= (SELECT m FROM latest) - INTERVAL 30 DAY GROUP BY item_id),
daily AS (
    SELECT item_id, CAST(started_at AS DATE) AS day, count(*) AS plays
    FROM history WHERE started_at IS NOT NULL GROUP BY item_id, CAST(started_at AS DATE)),
series AS (
    SELECT item_id, day, plays, row_number() OVER (PARTITION BY item_id ORDER BY day) AS rn,
           avg(plays) OVER (PARTITION BY item_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d,
           coalesce(plays - lag(plays, 7) OVER (PARTITION BY item_id ORDER BY day), 0) AS absolute_growth
    FROM daily),
ewma AS (
    SELECT a.item_id, a.day,
           sum(pow(0.5, a.rn - b.rn) * b.plays) / sum(pow(0.5, a.rn - b.rn)) AS ewma_3,
           sum(pow(0.75, a.rn - b.rn) * b.plays) / sum(pow(0.75, a.rn - b.rn)) AS ewma_7
    FROM series a JOIN series b ON a.item_id = b.item_id AND b.rn <= a.rn
    GROUP BY a.item_id, a.day),
trend AS (
    SELECT s.item_id, s.day, s.plays, s.rn, s.moving_avg_7d, s.plays / (s.moving_avg_7d + 1e-5) AS velocity,
           CAST(s.absolute_growth AS BIGINT) AS absolute_growth, e.ewma_3, e.ewma_7,
           e.ewma_3 / (e.ewma_7 + 1e-5) AS momentum
    FROM series s JOIN ewma e USING (item_id, day))
SELECT r.item_id, r.weekly_listenings, r.monthly_listenings, t.moving_avg_7d, t.velocity,
       t.absolute_growth, t.momentum
FROM recent_items r
LEFT JOIN (SELECT * FROM trend QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY day DESC) = 1) t USING (item_id)
