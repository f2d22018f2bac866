-- Settlement postcodes with the KLADR (type 10) code valid on 2024-10-30.
WITH RECURSIVE
valid AS (
    SELECT DISTINCT * FROM houses_params
    WHERE typeid = 5 AND startdate <= DATE '2024-10-30' AND DATE '2024-10-30' <= enddate),
hp AS (
    SELECT region, objectid, value FROM (
        SELECT *, row_number() OVER (PARTITION BY region, objectid ORDER BY startdate DESC, id DESC) AS rn
        FROM valid) WHERE rn = 1),
e AS (SELECT DISTINCT region, objectid, parentobjid FROM adm_hierarchy WHERE isactive = 1),
nodes AS (
    SELECT DISTINCT a.region, a.objectid FROM addressobjects a
    WHERE a.isactive = 1 AND EXISTS (SELECT 1 FROM e WHERE e.region = a.region AND e.objectid = a.objectid)),
walk(region, objectid, value) AS (
    SELECT e.region, e.parentobjid, hp.value
    FROM hp JOIN e ON e.region = hp.region AND e.objectid = hp.objectid
    JOIN nodes n ON n.region = e.region AND n.objectid = e.parentobjid
    UNION
    SELECT e.region, e.parentobjid, w.value
    FROM walk w JOIN e ON e.region = w.region AND e.objectid = w.objectid
    JOIN nodes n ON n.region = e.region AND n.objectid = e.parentobjid
),
settle AS (
SELECT a.region, min(w.value) AS zip_code, a.typename, a.name, a.level, a.objectid
FROM (SELECT DISTINCT region, objectid, typename, name, level FROM addressobjects
      WHERE isactive = 1 AND level BETWEEN 1 AND 6) a
JOIN walk w ON w.region = a.region AND w.objectid = a.objectid
GROUP BY a.region, a.typename, a.name, a.level, a.objectid),
codes AS (
    SELECT region, objectid,
           max(CASE WHEN typeid = 6 THEN value END) AS okato,
           max(CASE WHEN typeid = 7 THEN value END) AS oktmo,
           max(CASE WHEN typeid = 10 THEN value END) AS kladr
    FROM (SELECT *, row_number() OVER (PARTITION BY region, objectid, typeid ORDER BY startdate DESC, id DESC) AS rn
          FROM addr_obj_params
          WHERE typeid IN (6, 7, 10) AND startdate <= DATE '2024-10-30' AND DATE '2024-10-30' <= enddate)
    WHERE rn = 1
      AND (region, objectid) IN (SELECT region, objectid FROM addressobjects WHERE isactive = 1)
    GROUP BY region, objectid)
SELECT s.*, c.kladr FROM settle s LEFT JOIN codes c ON c.region = s.region AND c.objectid = s.objectid
