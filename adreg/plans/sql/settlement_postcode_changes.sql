-- Objects of levels 1-6 whose rolled-up postcode on 2024-01-01 differs from the one on 2024-10-30.
-- Each date is rolled up by its own recursive walk; an object not reached on a date counts as null.
WITH RECURSIVE
hp_before AS (
    SELECT region, objectid, value FROM (
        SELECT *, row_number() OVER (PARTITION BY region, objectid ORDER BY startdate DESC, id DESC) AS rn
        FROM houses_params
        WHERE typeid = 5 AND startdate <= DATE '2024-01-01' AND DATE '2024-01-01' <= enddate) WHERE rn = 1),
hp_after AS (
    SELECT region, objectid, value FROM (
        SELECT *, row_number() OVER (PARTITION BY region, objectid ORDER BY startdate DESC, id DESC) AS rn
        FROM houses_params
        WHERE typeid = 5 AND startdate <= DATE '2024-10-30' AND DATE '2024-10-30' <= enddate) WHERE rn = 1),
e AS (SELECT DISTINCT region, objectid, parentobjid FROM adm_hierarchy WHERE isactive = 1),
nodes AS (
    SELECT DISTINCT a.region, a.objectid FROM addressobjects a
    WHERE a.isactive = 1 AND EXISTS (SELECT 1 FROM e WHERE e.region = a.region AND e.objectid = a.objectid)),
walk_before(region, objectid, value) AS (
    SELECT e.region, e.parentobjid, hp.value
    FROM hp_before hp JOIN e ON e.region = hp.region AND e.objectid = hp.objectid
    JOIN nodes n ON n.region = e.region AND n.objectid = e.parentobjid
    UNION
    SELECT e.region, e.parentobjid, w.value
    FROM walk_before w JOIN e ON e.region = w.region AND e.objectid = w.objectid
    JOIN nodes n ON n.region = e.region AND n.objectid = e.parentobjid
),
walk_after(region, objectid, value) AS (
    SELECT e.region, e.parentobjid, hp.value
    FROM hp_after hp JOIN e ON e.region = hp.region AND e.objectid = hp.objectid
    JOIN nodes n ON n.region = e.region AND n.objectid = e.parentobjid
    UNION
    SELECT e.region, e.parentobjid, w.value
    FROM walk_after w JOIN e ON e.region = w.region AND e.objectid = w.objectid
    JOIN nodes n ON n.region = e.region AND n.objectid = e.parentobjid
),
objs AS (
    SELECT DISTINCT region, objectid, typename, name, level FROM addressobjects
    WHERE isactive = 1 AND level BETWEEN 1 AND 6),
b AS (
    SELECT a.region, a.objectid, a.typename, a.name, a.level, min(w.value) AS zip_code
    FROM objs a JOIN walk_before w ON w.region = a.region AND w.objectid = a.objectid
    GROUP BY ALL),
f AS (
    SELECT a.region, a.objectid, a.typename, a.name, a.level, min(w.value) AS zip_code
    FROM objs a JOIN walk_after w ON w.region = a.region AND w.objectid = a.objectid
    GROUP BY ALL)
SELECT coalesce(b.region, f.region) AS region, coalesce(b.objectid, f.objectid) AS objectid,
       coalesce(b.typename, f.typename) AS typename, coalesce(b.name, f.name) AS name,
       coalesce(b.level, f.level) AS level, b.zip_code AS zip_before, f.zip_code AS zip_after
FROM b FULL OUTER JOIN f
  ON b.region = f.region AND b.objectid = f.objectid AND b.typename IS NOT DISTINCT FROM f.typename
 AND b.name IS NOT DISTINCT FROM f.name AND b.level IS NOT DISTINCT FROM f.level
WHERE b.zip_code IS DISTINCT FROM f.zip_code
