-- Top 30 unseen content candidates per user.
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
    FROM tfm t JOIN lens l USING (item_id) JOIN dfs d USING (genre_id) CROSS JOIN bstats s),
nb AS (
    SELECT item_id, neighbor_id, sim, CAST(rank AS INTEGER) AS rank FROM (
        SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY sim DESC, neighbor_id) AS rank FROM (
            SELECT a.item_id, b.item_id AS neighbor_id, round(sum(a.weight * b.weight), 9) AS sim
            FROM bm25 a JOIN bm25 b USING (genre_id) GROUP BY a.item_id, b.item_id))
    WHERE rank <= 100),
cc AS (
    SELECT user_id, item_id, score, CAST(rank AS INTEGER) AS rank FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM (
            SELECT s.* FROM (
                SELECT c.user_id, n.neighbor_id AS item_id, round(sum(c.plays * n.sim), 9) AS score
                FROM (SELECT user_id, item_id, count(*) AS plays FROM history GROUP BY user_id, item_id) c
                JOIN nb n USING (item_id) GROUP BY c.user_id, n.neighbor_id) s
            ANTI JOIN (SELECT DISTINCT user_id, item_id FROM history) h USING (user_id, item_id)))
    WHERE rank <= 30)
SELECT user_id, item_id, score, rank FROM cc
