-- Rows, ids and named ids per object type.
SELECT type, count(*) AS rows, count(DISTINCT id) AS ids,
       count(DISTINCT id) FILTER (WHERE name IS NOT NULL AND regexp_replace(name, '^\s+|\s+$', '', 'g') <> '') AS named
FROM catalog_names GROUP BY type
