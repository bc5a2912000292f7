-- Lists that reach each position, and those whose track there was played afterwards.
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
asked AS (SELECT DISTINCT request_id, requested_at FROM rec_requests),
hits AS (
    SELECT o.source, o.rank, EXISTS (
        SELECT 1 FROM live_plays l
        WHERE l.user_id = o.user_id AND l.item_id = o.item_id AND l.received_at >= a.requested_at) AS hit
    FROM offline o JOIN asked a USING (request_id))
SELECT source, rank, count(*) AS lists, count(*) FILTER (WHERE hit) AS played,
       count(*) FILTER (WHERE hit) / count(*) AS uptake
FROM hits GROUP BY source, rank
