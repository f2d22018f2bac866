-- City of every postcode in the lookup or in use: the lookup's name, else the largest city or settlement with it.
WITH RECURSIVE
hp AS (
    SELECT region, objectid, value FROM (
        SELECT *, row_number() OVER (PARTITION BY region, objectid ORDER BY startdate DESC, id DESC) AS rn
        FROM houses_params
        WHERE typeid = 5 AND startdate <= DATE '2024-10-30' AND DATE '2024-10-30' <= enddate)
    WHERE rn = 1 AND value <> ''),
e AS (SELECT DISTINCT region, objectid, parentobjid FROM adm_hierarchy WHERE isactive = 1),
nodes AS (SELECT region, objectid FROM addressobjects WHERE isactive = 1 INTERSECT SELECT region, objectid FROM e),
h AS (
    SELECT region, objectid, value FROM hp
    JOIN (SELECT region, objectid FROM houses WHERE isactive = 1 INTERSECT SELECT region, objectid FROM e)
    USING (region, objectid)),
walk(region, house, value, objectid) AS (
    SELECT h.region, h.objectid, h.value, n.objectid FROM h JOIN e USING (region, objectid)
    JOIN nodes n ON n.region = e.region AND n.objectid = e.parentobjid
    UNION
    SELECT w.region, w.house, w.value, n.objectid FROM walk w JOIN e USING (region, objectid)
    JOIN nodes n ON n.region = e.region AND n.objectid = e.parentobjid),
latest AS (
    SELECT region, objectid, level, name,
           row_number() OVER (PARTITION BY region, objectid ORDER BY startdate DESC, id DESC) AS rn
    FROM addressobjects WHERE isactive = 1 AND level BETWEEN 1 AND 6),
ranked AS (
    SELECT w.value, l.name,
           row_number() OVER (PARTITION BY w.value ORDER BY count(*) DESC, l.level, w.region, w.objectid) AS rn
    FROM walk w JOIN latest l ON l.region = w.region AND l.objectid = w.objectid AND l.rn = 1
    WHERE l.level IN (5, 6) AND l.name <> ''
    GROUP BY w.value, l.name, l.level, w.region, w.objectid),
counts AS (SELECT value, count(*) AS houses FROM h GROUP BY value),
lookup AS (SELECT coalesce(CAST(code AS VARCHAR), zip_code) AS zip_code, nullif(city_name, '') AS city FROM city_indexes)
SELECT coalesce(l.zip_code, c.value) AS zip_code, coalesce(l.city, r.name) AS city_name,
       CASE WHEN l.city IS NOT NULL THEN 'external' WHEN r.name IS NOT NULL THEN 'register' END AS source,
       coalesce(c.houses, 0) AS houses
FROM lookup l FULL JOIN counts c ON c.value = l.zip_code
LEFT JOIN ranked r ON r.value = coalesce(l.zip_code, c.value) AND r.rn = 1
