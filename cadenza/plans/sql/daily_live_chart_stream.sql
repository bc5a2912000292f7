-- The 100 most played clean tracks of each day of live plays; a redelivered post counts once.
WITH plays AS (
    SELECT DISTINCT ON (seq) seq, item_id, CAST(received_at AS DATE) AS day FROM live_plays
), counts AS (
    SELECT day, item_id, count(*) AS listenings
    FROM plays
    WHERE item_id IN (SELECT track_id FROM tracks WHERE len(genres) > 0)
    GROUP BY day, item_id
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY listenings DESC, item_id) AS INT) AS rank,
       item_id, listenings
FROM counts
QUALIFY row_number() OVER (PARTITION BY day ORDER BY listenings DESC, item_id) <= 100
