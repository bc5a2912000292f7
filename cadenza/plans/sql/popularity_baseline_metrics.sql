-- Metrics of the training popularity list.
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
pop AS (
    SELECT item_id FROM (SELECT item_id, count(*) AS c FROM split WHERE part = 'train' GROUP BY item_id)
    ORDER BY c DESC, item_id LIMIT 10),
truth AS (SELECT user_id, item_id FROM split WHERE part = 'holdout'),
recs AS (SELECT u.user_id, p.item_id FROM (SELECT DISTINCT user_id FROM truth) u CROSS JOIN pop p),
truth_c AS (SELECT user_id, item_id, count(*) AS c FROM truth GROUP BY user_id, item_id),
hist_c AS (SELECT user_id, item_id, count(*) AS c FROM history GROUP BY user_id, item_id),
rel AS (SELECT user_id, count(DISTINCT item_id) AS rel FROM truth GROUP BY user_id),
top AS (SELECT user_id, item_id FROM recs WHERE user_id IN (SELECT user_id FROM truth)),
per_user AS (
    SELECT t.user_id, count(*) AS n, sum(coalesce(d.c, 0)) AS hits_default,
           sum(CASE WHEN d.c IS NULL THEN 0 ELSE 1 END) AS hits_distinct
    FROM top t LEFT JOIN truth_c d USING (user_id, item_id) GROUP BY t.user_id),
pr AS (
    SELECT avg(hits_default / n) AS p_def, avg(hits_default / least(rel, 10)) AS r_def,
           avg(hits_distinct / n) AS p_dis, avg(hits_distinct / least(rel, 10)) AS r_dis, count(*) AS users
    FROM per_user JOIN rel USING (user_id)),
nov AS (
    SELECT 1 - sum(coalesce(h.c, 0)) / sum(coalesce(h.c, 1)) AS nov_def,
           1 - avg(CASE WHEN h.c IS NULL THEN 0 ELSE 1 END) AS nov_dis
    FROM top t LEFT JOIN hist_c h USING (user_id, item_id)),
cov AS (SELECT count(DISTINCT item_id) / (SELECT count(*) FROM clean_tracks) AS cov FROM top)
SELECT 'default' AS mode, p_def AS precision_at_10, r_def AS recall_at_10, cov AS coverage_at_10,
       nov_def AS novelty_at_10, users FROM pr, nov, cov
UNION ALL
SELECT 'distinct', p_dis, r_dis, cov, nov_dis, users FROM pr, nov, cov
