-- Dense codes for users, tracks and genres.
WITH clean_tracks AS (
    SELECT track_id AS item_id, albums, artists, genres
    FROM tracks
    WHERE genres IS NOT NULL AND len(genres) > 0),
clean_plays AS (
    SELECT DISTINCT user_id, track_id AS item_id, track_seq, started_at
    FROM interactions
    WHERE track_id IN (SELECT item_id FROM clean_tracks)),
user_dict AS (
    SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_code
    FROM (SELECT DISTINCT user_id FROM clean_plays)),
item_dict AS (
    SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS INTEGER) AS item_code
    FROM clean_tracks)
SELECT 'user' AS kind, user_id AS id, user_code AS code FROM user_dict
UNION ALL
SELECT 'item', item_id, item_code FROM item_dict
UNION ALL
SELECT 'genre', genre_id, CAST(row_number() OVER (ORDER BY genre_id) - 1 AS INTEGER)
FROM (SELECT DISTINCT unnest(genres) AS genre_id FROM clean_tracks) WHERE genre_id IS NOT NULL
