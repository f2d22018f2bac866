-- Full address of every current house: chain objects top-down, then the house label.
WITH RECURSIVE
e AS (SELECT DISTINCT region, objectid, parentobjid FROM adm_hierarchy WHERE isactive = 1),
nodes AS (
    SELECT DISTINCT a.region, a.objectid FROM addressobjects a
    WHERE a.isactive = 1 AND EXISTS (SELECT 1 FROM e WHERE e.region = a.region AND e.objectid = a.objectid)),
parts AS (
    SELECT DISTINCT region, objectid, coalesce(typename, '') || ' ' || coalesce(name, '') AS part
    FROM addressobjects WHERE isactive = 1),
labels AS (
    SELECT DISTINCT h.region, h.objectid,
           replace(replace(replace(replace(
               coalesce(h.housenum, '') || ' ' || coalesce(ht.descr, '') || ' ' || coalesce(a1.descr, '') || ' ' ||
               coalesce(h.addnum1, '') || ' ' || coalesce(a2.descr, '') || ' ' || coalesce(h.addnum2, ''),
               '  ', ' '), '  ', ' '), '  ', ' '), '  ', ' ') AS label
    FROM houses h
    LEFT JOIN (SELECT DISTINCT id, descr FROM housetypes) ht ON ht.id = h.housetype
    LEFT JOIN (SELECT DISTINCT id, descr FROM addhousetypes) a1 ON a1.id = h.addtype1
    LEFT JOIN (SELECT DISTINCT id, descr FROM addhousetypes) a2 ON a2.id = h.addtype2
    WHERE h.isactive = 1),
walk(region, objectid, cur, addr, depth) AS (
    SELECT h.region, h.objectid, e.parentobjid, p.part, 1
    FROM (SELECT DISTINCT region, objectid FROM labels) h
    JOIN e ON e.region = h.region AND e.objectid = h.objectid
    JOIN nodes n ON n.region = e.region AND n.objectid = e.parentobjid
    JOIN parts p ON p.region = e.region AND p.objectid = e.parentobjid
    UNION ALL
    SELECT w.region, w.objectid, e.parentobjid, p.part || ', ' || w.addr, w.depth + 1
    FROM walk w
    JOIN e ON e.region = w.region AND e.objectid = w.cur
    JOIN nodes n ON n.region = e.region AND n.objectid = e.parentobjid
    JOIN parts p ON p.region = e.region AND p.objectid = e.parentobjid),
fin AS (
    SELECT w.region, w.objectid, w.addr, w.depth FROM walk w
    JOIN e ON e.region = w.region AND e.objectid = w.cur
    WHERE e.parentobjid = 0
       OR NOT EXISTS (SELECT 1 FROM nodes n WHERE n.region = e.region AND n.objectid = e.parentobjid)),
cand AS (
    SELECT l.region, l.objectid, f.addr || ', ' || l.label AS address, f.depth
    FROM labels l JOIN fin f ON f.region = l.region AND f.objectid = l.objectid
    UNION ALL
    SELECT l.region, l.objectid, l.label, 0 FROM labels l
    WHERE NOT EXISTS (SELECT 1 FROM fin f WHERE f.region = l.region AND f.objectid = l.objectid))
SELECT region, objectid, min(address) AS address,
       CAST(min(depth) FILTER (WHERE address = (SELECT min(c2.address) FROM cand c2
                                                 WHERE c2.region = cand.region AND c2.objectid = cand.objectid)) AS BIGINT) AS depth
FROM cand GROUP BY region, objectid
