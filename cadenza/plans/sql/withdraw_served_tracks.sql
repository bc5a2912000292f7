WITH latest AS (
  SELECT DISTINCT ON (track_id) track_id, genres FROM catalog_updates ORDER BY track_id, update_id DESC
), catalogue AS (
  SELECT track_id FROM latest WHERE len(genres) > 0
  UNION ALL
  SELECT track_id FROM tracks WHERE len(genres) > 0 AND track_id NOT IN (SELECT track_id FROM latest)
), kept AS (
  SELECT 'personal' AS list, user_id AS owner_id, item_id, cb_score AS score, rank AS stored
  FROM served_recs WHERE item_id IN (FROM catalogue)
  UNION ALL
  SELECT 'similar', item_id, similar_item_id, score::DOUBLE, rank
  FROM served_similar WHERE item_id IN (FROM catalogue) AND similar_item_id IN (FROM catalogue)
)
SELECT list, owner_id, (row_number() OVER (PARTITION BY list, owner_id ORDER BY stored))::INT AS rank, item_id, score
FROM kept
