-- previd / nextid links pointing to no version of the same object.
WITH ao AS (SELECT DISTINCT region, id, objectid, previd, nextid FROM addressobjects),
     ho AS (SELECT DISTINCT region, id, objectid, previd, nextid FROM houses),
     links AS (
        SELECT 'addressobjects' AS table_name, region, id, objectid, 'previd' AS link, previd AS target_id FROM ao
        UNION ALL SELECT 'addressobjects', region, id, objectid, 'nextid', nextid FROM ao
        UNION ALL SELECT 'houses', region, id, objectid, 'previd', previd FROM ho
        UNION ALL SELECT 'houses', region, id, objectid, 'nextid', nextid FROM ho)
SELECT l.* FROM links l
WHERE l.target_id IS NOT NULL AND l.target_id <> 0
  AND NOT EXISTS (
      SELECT 1 FROM addressobjects t WHERE l.table_name = 'addressobjects' AND t.region = l.region
        AND t.objectid = l.objectid AND t.id = l.target_id)
  AND NOT EXISTS (
      SELECT 1 FROM houses t WHERE l.table_name = 'houses' AND t.region = l.region
        AND t.objectid = l.objectid AND t.id = l.target_id)
