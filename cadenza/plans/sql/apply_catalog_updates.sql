WITH latest AS (
  SELECT * FROM (SELECT DISTINCT ON (track_id) * FROM catalog_updates ORDER BY track_id, update_id DESC)
), merged AS (
  SELECT track_id, albums, artists, genres,
         CASE WHEN track_id IN (SELECT track_id FROM tracks) THEN 'replaced' ELSE 'added' END AS change
  FROM latest
  UNION ALL
  SELECT track_id, albums, artists, genres, 'kept' FROM tracks
  WHERE track_id NOT IN (SELECT track_id FROM latest)
)
SELECT track_id AS item_id, albums, artists, genres, change FROM merged WHERE len(genres) > 0
