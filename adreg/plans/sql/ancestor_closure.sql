-- Every ancestor of every object through active edges, with the smallest distance.
WITH RECURSIVE e AS (SELECT DISTINCT region, objectid, parentobjid FROM adm_hierarchy WHERE isactive = 1 AND parentobjid <> 0),
walk(region, objectid, ancestor_objectid, depth) AS (
    SELECT region, objectid, parentobjid, 1 FROM e
    UNION
    SELECT w.region, w.objectid, e.parentobjid, w.depth + 1
    FROM walk w JOIN e ON e.region = w.region AND e.objectid = w.ancestor_objectid)
SELECT region, objectid, ancestor_objectid, CAST(min(depth) AS BIGINT) AS depth FROM walk
GROUP BY region, objectid, ancestor_objectid
