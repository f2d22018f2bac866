-- Objects whose active administrative edges name two or more distinct parents.
SELECT region, objectid, count(*) AS n_parents, list_sort(list(parentobjid)) AS parents
FROM (SELECT DISTINCT region, objectid, parentobjid FROM adm_hierarchy WHERE isactive = 1)
GROUP BY region, objectid HAVING count(*) >= 2
