-- Houses behind the smallest postcode of each object of levels 1-6, each counted once.
WITH RECURSIVE
hp AS (
    SELECT region, objectid, value FROM (
        SELECT *, row_number() OVER (PARTITION BY region, objectid ORDER BY startdate DESC, id DESC) AS rn
        FROM houses_params
        WHERE typeid = 5 AND startdate <= DATE '2024-10-30' AND DATE '2024-10-30' <= enddate)
    WHERE rn = 1 AND value IS NOT NULL),
e AS (SELECT DISTINCT region, objectid, parentobjid FROM adm_hierarchy WHERE isactive = 1),
nodes AS (SELECT region, objectid FROM addressobjects WHERE isactive = 1 INTERSECT SELECT region, objectid FROM e),
walk(region, house, objectid) AS (
    SELECT hp.region, hp.objectid, n.objectid FROM hp JOIN e USING (region, objectid)
    JOIN nodes n ON n.region = e.region AND n.objectid = e.parentobjid
    UNION
    SELECT w.region, w.house, n.objectid FROM walk w JOIN e USING (region, objectid)
    JOIN nodes n ON n.region = e.region AND n.objectid = e.parentobjid),
below AS (
    SELECT w.region, w.objectid, hp.value, EXISTS (
        SELECT 1 FROM houses h WHERE h.region = w.region AND h.objectid = w.house AND h.isactive = 1) AS stands
    FROM walk w JOIN hp ON hp.region = w.region AND hp.objectid = w.house
    WHERE EXISTS (SELECT 1 FROM addressobjects a WHERE a.region = w.region AND a.objectid = w.objectid
                  AND a.isactive = 1 AND a.level BETWEEN 1 AND 6)),
by_value AS (
    SELECT region, objectid, value, count(*) AS n, count(*) FILTER (WHERE stands) AS standing,
           row_number() OVER (PARTITION BY region, objectid ORDER BY value) AS least,
           row_number() OVER (PARTITION BY region, objectid ORDER BY count(*) DESC, value) AS most
    FROM below GROUP BY region, objectid, value)
SELECT region, objectid, max(value) FILTER (WHERE least = 1) AS zip_code, CAST(sum(n) AS BIGINT) AS houses,
       count(*) AS postcodes, max(n) FILTER (WHERE least = 1) AS with_zip_code,
       max(standing) FILTER (WHERE least = 1) AS standing, max(value) FILTER (WHERE most = 1) AS main_zip_code,
       max(n) FILTER (WHERE most = 1) AS with_main
FROM by_value GROUP BY region, objectid
