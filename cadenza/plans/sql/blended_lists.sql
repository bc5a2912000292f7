-- Blended list per request.
WITH clean_tracks AS (
    SELECT track_id AS item_id, albums, artists, genres
    FROM tracks
    WHERE genres IS NOT NULL AND len(genres) > 0),
clean_plays AS (
    SELECT DISTINCT user_id, track_id AS item_id, track_seq, started_at
    FROM interactions
    WHERE track_id IN (SELECT item_id FROM clean_tracks)),
popular AS (
    SELECT item_id, listenings,
           CAST(row_number() OVER (ORDER BY listenings DESC, item_id) AS INTEGER) AS rank
    FROM (SELECT item_id, count(*) AS listenings FROM clean_plays GROUP BY item_id)
    ORDER BY listenings DESC, item_id LIMIT 100),
lp AS (SELECT DISTINCT seq, user_id, item_id FROM live_plays),
req AS (SELECT DISTINCT request_id, user_id, coalesce(count, 10) AS k FROM rec_requests),
offline AS (
    SELECT request_id, user_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY r, item_id) AS INTEGER) AS rank,
           item_id, source
    FROM (
        SELECT q.request_id, q.user_id, s.item_id, s.rank AS r, 'personal' AS source
        FROM req q JOIN served_recs s USING (user_id) WHERE s.rank <= q.k
        UNION ALL
        SELECT q.request_id, q.user_id, p.item_id, p.rank, 'default'
        FROM req q JOIN popular p ON p.rank <= q.k
        WHERE q.user_id NOT IN (SELECT user_id FROM served_recs))),
uk AS (SELECT DISTINCT user_id, k FROM req),
recent AS (
    SELECT u.user_id, u.k, p.seq, p.item_id
    FROM uk u JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS pos FROM lp) p
      ON p.user_id = u.user_id AND p.pos <= u.k),
cand AS (
    SELECT r.user_id, r.k, s.similar_item_id AS item_id, s.score, r.seq, s.rank AS nrank
    FROM recent r JOIN served_similar s ON s.item_id = r.item_id AND s.rank <= r.k),
best AS (
    SELECT * FROM cand
    QUALIFY row_number() OVER (PARTITION BY user_id, k, item_id ORDER BY score DESC, seq DESC, nrank) = 1),
online AS (
    SELECT user_id, k, item_id, rank FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, k ORDER BY score DESC, seq DESC, nrank, item_id) AS rank
        FROM best) WHERE rank <= k),
both_lists AS (
    SELECT q.request_id, q.k, o.item_id, o.rank * 2 AS o FROM req q JOIN online o ON o.user_id = q.user_id AND o.k = q.k
    UNION ALL
    SELECT f.request_id, q.k, f.item_id, f.rank * 2 + 1 FROM offline f JOIN req q USING (request_id) WHERE f.rank <= q.k),
firsts AS (SELECT request_id, k, item_id, min(o) AS o FROM both_lists GROUP BY request_id, k, item_id)
SELECT f.request_id, q.user_id, CAST(f.rank AS INTEGER) AS rank, f.item_id
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY o, item_id) AS rank FROM firsts) f
JOIN req q USING (request_id)
WHERE f.rank <= f.k
