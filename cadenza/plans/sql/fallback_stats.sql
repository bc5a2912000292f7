-- Requests per answer source.
SELECT CASE WHEN user_id IN (SELECT user_id FROM served_recs) THEN 'personal' ELSE 'default' END AS source,
       count(*) AS requests, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT request_id, user_id FROM rec_requests) GROUP BY 1
