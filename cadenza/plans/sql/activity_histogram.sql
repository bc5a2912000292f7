-- Log-scale histogram of plays per user.
WITH raw_distinct AS (
    SELECT DISTINCT user_id, track_id, track_seq, started_at FROM interactions),
per_user AS (
    SELECT log10(count(track_id)) AS x FROM raw_distinct GROUP BY user_id HAVING count(track_id) >= 1),
bounds AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20.0 AS w FROM per_user),
binned AS (
    SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((p.x - b.lo) / b.w) AS INTEGER) + 1, 20) END AS bin
    FROM per_user p, bounds b)
SELECT CAST(g.bin AS INTEGER) AS bin, pow(10.0, b.lo + (g.bin - 1) * b.w) AS lower_plays,
       pow(10.0, b.lo + g.bin * b.w) AS upper_plays, CAST(coalesce(c.users, 0) AS BIGINT) AS users
FROM range(1, 21) g(bin)
CROSS JOIN bounds b
LEFT JOIN (SELECT bin, count(*) AS users FROM binned GROUP BY bin) c ON c.bin = g.bin
