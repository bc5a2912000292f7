WITH latest AS (
  SELECT DISTINCT ON (track_id) track_id, genres FROM catalog_updates ORDER BY track_id, update_id DESC
), catalogue AS (
  SELECT track_id, genres FROM latest
  UNION ALL
  SELECT track_id, genres FROM tracks WHERE track_id NOT IN (SELECT track_id FROM latest)
), tagged AS (
  SELECT DISTINCT track_id, unnest(genres) AS genre_id FROM catalogue
), played AS (
  SELECT DISTINCT track_id FROM interactions
  WHERE started_at < TIMESTAMP '2022-12-17' AND track_id IS NOT NULL
)
SELECT genre_id, count(*) AS tracks, count(*) FILTER (WHERE p.track_id IS NULL) AS cold_tracks,
       count(*) FILTER (WHERE p.track_id IS NULL) / count(*) AS cold_share
FROM tagged t LEFT JOIN played p USING (track_id)
WHERE genre_id IS NOT NULL GROUP BY genre_id
