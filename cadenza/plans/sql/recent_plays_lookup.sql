-- Newest ten live plays per user.
WITH lp AS (SELECT DISTINCT seq, user_id, item_id FROM live_plays)
SELECT user_id, CAST(pos AS INTEGER) AS pos, item_id
FROM (SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS pos FROM lp)
WHERE pos <= 10
