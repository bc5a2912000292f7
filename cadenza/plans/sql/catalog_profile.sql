-- Per-column profile of the raw tables.
SELECT 'tracks' AS table_name, 'track_id' AS column_name, 'bigint' AS data_type,
       count(*) AS row_count, count(*) FILTER (WHERE track_id IS NULL) AS null_count,
       NULL::BIGINT AS empty_count, CAST(max(track_id) AS VARCHAR) AS max_value FROM tracks
UNION ALL SELECT 'tracks', 'albums', 'array<bigint>', count(*), count(*) FILTER (WHERE albums IS NULL),
       count(*) FILTER (WHERE len(albums) = 0), NULL FROM tracks
UNION ALL SELECT 'tracks', 'artists', 'array<bigint>', count(*), count(*) FILTER (WHERE artists IS NULL),
       count(*) FILTER (WHERE len(artists) = 0), NULL FROM tracks
UNION ALL SELECT 'tracks', 'genres', 'array<bigint>', count(*), count(*) FILTER (WHERE genres IS NULL),
       count(*) FILTER (WHERE len(genres) = 0), NULL FROM tracks
UNION ALL SELECT 'interactions', 'user_id', 'bigint', count(*), count(*) FILTER (WHERE user_id IS NULL),
       NULL, CAST(max(user_id) AS VARCHAR) FROM interactions
UNION ALL SELECT 'interactions', 'track_id', 'bigint', count(*), count(*) FILTER (WHERE track_id IS NULL),
       NULL, CAST(max(track_id) AS VARCHAR) FROM interactions
UNION ALL SELECT 'interactions', 'track_seq', 'int', count(*), count(*) FILTER (WHERE track_seq IS NULL),
       NULL, CAST(max(track_seq) AS VARCHAR) FROM interactions
UNION ALL SELECT 'interactions', 'started_at', 'timestamp_ntz', count(*), count(*) FILTER (WHERE started_at IS NULL),
       NULL, strftime(max(started_at), '%Y-%m-%d %H:%M:%S') FROM interactions
UNION ALL SELECT 'interactions', '__index_level_0__', 'bigint', count(*),
       count(*) FILTER (WHERE __index_level_0__ IS NULL), NULL, CAST(max(__index_level_0__) AS VARCHAR)
FROM interactions
