-- One-row data quality report.
SELECT
    (SELECT count(*) FROM tracks) AS tracks,
    (SELECT count(*) FROM tracks WHERE genres IS NULL OR len(genres) = 0) AS untagged_tracks,
    (SELECT count(*) FROM interactions) AS plays,
    (SELECT count(*) FROM interactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM interactions)) AS repeated_plays,
    (SELECT count(*) FROM interactions WHERE track_id IS NULL) AS null_track_plays,
    (SELECT count(*) FROM interactions WHERE started_at IS NULL) AS null_time_plays,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM interactions) d
      WHERE d.track_id IS NOT NULL AND d.track_id NOT IN (SELECT track_id FROM tracks)) AS orphan_plays,
    (SELECT count(*) FROM tracks t WHERE NOT EXISTS (
        SELECT 1 FROM catalog_names n WHERE n.type = 'track' AND n.id = t.track_id
          AND n.name IS NOT NULL AND regexp_replace(n.name, '^\s+|\s+$', '', 'g') <> '')) AS unnamed_tracks,
    (SELECT count(*) FROM catalog_names) - (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_names)) AS repeated_names
