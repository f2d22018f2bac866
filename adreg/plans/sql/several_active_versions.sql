-- Objects with two or more distinct active versions.
WITH a AS (SELECT DISTINCT * FROM addressobjects WHERE isactive = 1)
SELECT region, objectid, count(*) AS n_active,
       coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS names,
       count(DISTINCT (coalesce(name, chr(0) || 'null'), coalesce(typename, chr(0) || 'null'))) = 1 AS same_name
FROM a GROUP BY region, objectid HAVING count(*) >= 2
