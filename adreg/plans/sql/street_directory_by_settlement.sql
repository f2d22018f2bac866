-- Streets (level 8 parents in the house directory) under their nearest city or settlement
-- (level 5 or 6) up the municipal tree, with their sorted non-empty postcodes and house counts.
WITH RECURSIVE
dir AS (
    SELECT DISTINCT h.region, h.objectid AS h_objectid, m.parentobjid AS addr_objectid, s.level,
           p.value AS zip_code, s.typename, s.name
    FROM houses h
    JOIN houses_params p ON p.region = h.region AND p.objectid = h.objectid AND p.typeid = 5
         AND p.startdate <= DATE '2024-10-30' AND DATE '2024-10-30' <= p.enddate
    JOIN mun_hierarchy m ON m.region = h.region AND m.objectid = h.objectid AND m.isactive = 1
    JOIN mun_hierarchy m2 ON m2.region = m.region AND m2.objectid = m.parentobjid AND m2.isactive = 1
    JOIN addressobjects s ON s.region = m.region AND s.objectid = m.parentobjid AND s.isactive = 1
    WHERE h.isactive = 1),
streets AS (
    SELECT region, addr_objectid AS street_objectid, typename AS street_typename, name AS street_name,
           string_agg(DISTINCT zip_code, ', ' ORDER BY zip_code) FILTER (WHERE zip_code <> '') AS postcodes,
           count(DISTINCT h_objectid) AS houses
    FROM dir WHERE level = 8
    GROUP BY region, addr_objectid, typename, name),
current_objects AS (SELECT DISTINCT region, objectid FROM addressobjects WHERE isactive = 1),
targets AS (SELECT DISTINCT region, objectid FROM addressobjects WHERE isactive = 1 AND level IN (5, 6)),
e AS (
    SELECT DISTINCT m.region, m.objectid, m.parentobjid FROM mun_hierarchy m
    WHERE m.isactive = 1 AND m.parentobjid <> 0
      AND EXISTS (SELECT 1 FROM current_objects c WHERE c.region = m.region AND c.objectid = m.objectid)),
walk(region, seed, objectid, depth, hit) AS (
    SELECT e.region, e.objectid, e.parentobjid, 1,
           EXISTS (SELECT 1 FROM targets t WHERE t.region = e.region AND t.objectid = e.parentobjid)
    FROM e WHERE EXISTS (SELECT 1 FROM streets s WHERE s.region = e.region AND s.street_objectid = e.objectid)
    UNION
    SELECT e.region, w.seed, e.parentobjid, w.depth + 1,
           EXISTS (SELECT 1 FROM targets t WHERE t.region = e.region AND t.objectid = e.parentobjid)
    FROM walk w JOIN e ON e.region = w.region AND e.objectid = w.objectid
    WHERE NOT w.hit),
nearest AS (
    SELECT region, seed, objectid FROM (
        SELECT *, min(depth) OVER (PARTITION BY region, seed) AS best FROM walk WHERE hit)
    WHERE depth = best),
labels AS (
    SELECT DISTINCT region, objectid, typename, name, level FROM addressobjects
    WHERE isactive = 1 AND level IN (5, 6))
SELECT s.region, n.objectid AS settlement_objectid, l.typename AS settlement_typename,
       l.name AS settlement_name, l.level AS settlement_level, s.street_objectid, s.street_typename,
       s.street_name, s.postcodes, s.houses
FROM streets s
LEFT JOIN (SELECT DISTINCT region, seed, objectid FROM nearest) n
       ON n.region = s.region AND n.seed = s.street_objectid
LEFT JOIN labels l ON l.region = n.region AND l.objectid = n.objectid
