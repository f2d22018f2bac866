-- For each current house without a postcode: the nearest object above it with houses that have one.
WITH RECURSIVE
hp AS (
    SELECT region, objectid, value FROM (
        SELECT *, row_number() OVER (PARTITION BY region, objectid ORDER BY startdate DESC, id DESC) AS rn
        FROM houses_params
        WHERE typeid = 5 AND startdate <= DATE '2024-10-30' AND DATE '2024-10-30' <= enddate)
    WHERE rn = 1 AND value <> ''),
e AS (SELECT DISTINCT region, objectid, parentobjid FROM adm_hierarchy WHERE isactive = 1),
nodes AS (SELECT region, objectid FROM addressobjects WHERE isactive = 1 INTERSECT SELECT region, objectid FROM e),
h AS (SELECT region, objectid FROM houses WHERE isactive = 1 INTERSECT SELECT region, objectid FROM e),
walk(region, house, objectid, depth) AS (
    SELECT h.region, h.objectid, n.objectid, 1 FROM h JOIN e USING (region, objectid)
    JOIN nodes n ON n.region = e.region AND n.objectid = e.parentobjid
    UNION
    SELECT w.region, w.house, n.objectid, w.depth + 1 FROM walk w JOIN e USING (region, objectid)
    JOIN nodes n ON n.region = e.region AND n.objectid = e.parentobjid
    WHERE w.depth < 30),
donors AS (
    SELECT DISTINCT w.region, w.objectid, w.house, hp.value
    FROM walk w JOIN hp ON hp.region = w.region AND hp.objectid = w.house),
by_value AS (SELECT region, objectid, value, count(*) AS n FROM donors GROUP BY region, objectid, value),
sources AS (
    SELECT region, objectid, value, n, CAST(sum(n) OVER (PARTITION BY region, objectid) AS BIGINT) AS donors,
           row_number() OVER (PARTITION BY region, objectid ORDER BY n DESC, value) AS rn
    FROM by_value),
nearest AS (
    SELECT w.region, w.house, w.objectid, w.depth, s.value, s.n, s.donors,
           row_number() OVER (PARTITION BY w.region, w.house ORDER BY w.depth, w.objectid) AS rn
    FROM walk w JOIN sources s ON s.region = w.region AND s.objectid = w.objectid AND s.rn = 1)
SELECT h.region, h.objectid, n.value AS zip_code, n.objectid AS source_objectid, CAST(n.depth AS BIGINT) AS depth,
       coalesce(n.donors, 0) AS donors, coalesce(n.n, 0) AS agreeing
FROM h LEFT JOIN nearest n ON n.region = h.region AND n.house = h.objectid AND n.rn = 1
WHERE NOT EXISTS (SELECT 1 FROM hp WHERE hp.region = h.region AND hp.objectid = h.objectid)
