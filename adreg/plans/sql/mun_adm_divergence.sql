-- Current houses whose direct parents differ between the administrative and municipal trees.
WITH cur AS (SELECT DISTINCT region, objectid FROM houses WHERE isactive = 1),
adm AS (SELECT region, objectid, list_sort(list(DISTINCT parentobjid)) AS p FROM adm_hierarchy WHERE isactive = 1 GROUP BY region, objectid),
mun AS (SELECT region, objectid, list_sort(list(DISTINCT parentobjid)) AS p FROM mun_hierarchy WHERE isactive = 1 GROUP BY region, objectid)
SELECT c.region, c.objectid, list_min(a.p) AS adm_parent, list_min(m.p) AS mun_parent,
       CAST(len(a.p) AS BIGINT) AS n_adm, CAST(len(m.p) AS BIGINT) AS n_mun
FROM cur c JOIN adm a ON a.region = c.region AND a.objectid = c.objectid
JOIN mun m ON m.region = c.region AND m.objectid = c.objectid
WHERE a.p <> m.p
