-- Final recent-plays store after the stream.
WITH lp AS (SELECT DISTINCT seq, user_id, item_id FROM live_plays)
SELECT user_id, CAST(pos AS INTEGER) AS pos, item_id, seq
FROM (SELECT user_id, item_id, seq, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS pos FROM lp)
WHERE pos <= 11
