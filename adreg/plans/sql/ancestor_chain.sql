-- Path of object 1000500 in region 50 to the root, all edge and object versions, as a multiset.
WITH RECURSIVE chain(depth, id, region, objectid, parentobjid, isactive) AS (
    SELECT 1, id, region, objectid, parentobjid, isactive FROM adm_hierarchy WHERE region = 50 AND objectid = 1000500
    UNION ALL
    SELECT c.depth + 1, e.id, e.region, e.objectid, e.parentobjid, e.isactive
    FROM chain c JOIN adm_hierarchy e ON e.region = c.region AND e.objectid = c.parentobjid
    WHERE c.parentobjid <> 0)
SELECT CAST(c.depth AS BIGINT) AS depth, c.id AS edge_id, c.region, c.objectid, c.parentobjid, c.isactive AS edge_isactive,
       o.id AS object_id, o.name, o.typename, o.level, o.isactive AS object_isactive
FROM chain c LEFT JOIN addressobjects o ON o.region = c.region AND o.objectid = c.objectid
