-- Tracks similar to each user's latest live plays.
WITH lp AS (SELECT DISTINCT seq, user_id, item_id FROM live_plays),
recent AS (
    SELECT user_id, seq, item_id
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS pos FROM lp) WHERE pos <= 10),
cand AS (
    SELECT r.user_id, s.similar_item_id AS item_id, s.score, r.seq, s.rank AS nrank
    FROM recent r JOIN served_similar s ON s.item_id = r.item_id AND s.rank <= 10),
best AS (
    SELECT * FROM cand
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY score DESC, seq DESC, nrank) = 1)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, seq DESC, nrank, item_id) AS rank FROM best)
WHERE rank <= 10
