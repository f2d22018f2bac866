-- Active edges whose parent has no active edge or no active address object, per tree.
SELECT DISTINCT 'adm' AS tree, e.region, e.id, e.objectid, e.parentobjid,
       CASE WHEN NOT EXISTS (SELECT 1 FROM adm_hierarchy p WHERE p.isactive = 1 AND p.region = e.region AND p.objectid = e.parentobjid)
            THEN 'no_parent_edge' ELSE 'no_parent_object' END AS reason
FROM adm_hierarchy e
WHERE e.isactive = 1 AND e.parentobjid <> 0
  AND (NOT EXISTS (SELECT 1 FROM adm_hierarchy p WHERE p.isactive = 1 AND p.region = e.region AND p.objectid = e.parentobjid)
       OR NOT EXISTS (SELECT 1 FROM addressobjects o WHERE o.isactive = 1 AND o.region = e.region AND o.objectid = e.parentobjid))
UNION ALL
SELECT DISTINCT 'mun' AS tree, e.region, e.id, e.objectid, e.parentobjid,
       CASE WHEN NOT EXISTS (SELECT 1 FROM mun_hierarchy p WHERE p.isactive = 1 AND p.region = e.region AND p.objectid = e.parentobjid)
            THEN 'no_parent_edge' ELSE 'no_parent_object' END AS reason
FROM mun_hierarchy e
WHERE e.isactive = 1 AND e.parentobjid <> 0
  AND (NOT EXISTS (SELECT 1 FROM mun_hierarchy p WHERE p.isactive = 1 AND p.region = e.region AND p.objectid = e.parentobjid)
       OR NOT EXISTS (SELECT 1 FROM addressobjects o WHERE o.isactive = 1 AND o.region = e.region AND o.objectid = e.parentobjid))
