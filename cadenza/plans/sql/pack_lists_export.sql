-- Served lists packed as arrays.
SELECT user_id, list(item_id ORDER BY rank) AS recs, list(cb_score ORDER BY rank) AS scores,
       CAST(count(*) AS INTEGER) AS n
FROM served_recs GROUP BY user_id
