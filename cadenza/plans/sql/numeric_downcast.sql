-- Narrowest integer type per column.
SELECT column_name, min_value, max_value,
       CASE WHEN min_value IS NULL OR (min_value >= -128 AND max_value <= 127) THEN 'tinyint'
            WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
            WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM (
    SELECT 'user_id' AS column_name, min(user_id)::BIGINT AS min_value, max(user_id)::BIGINT AS max_value FROM interactions
    UNION ALL SELECT 'track_id', min(track_id), max(track_id) FROM interactions
    UNION ALL SELECT 'track_seq', min(track_seq), max(track_seq) FROM interactions
    UNION ALL SELECT '__index_level_0__', min(__index_level_0__), max(__index_level_0__) FROM interactions)
