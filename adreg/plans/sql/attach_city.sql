-- Directory rows stamped with the city of their postcode.
WITH dir AS (
    SELECT DISTINCT h.region, h.objectid AS h_objectid, m.parentobjid AS addr_objectid, s.level, p.value AS zip_code,
       s.typename, s.name, ht.descr AS housetype, h.housenum, a1.descr AS addtype1, h.addnum1,
       a2.descr AS addtype2, h.addnum2
    FROM houses h
JOIN houses_params p ON p.region = h.region AND p.objectid = h.objectid AND p.typeid = 5
     AND p.startdate <= DATE '2024-10-30' AND DATE '2024-10-30' <= p.enddate
JOIN mun_hierarchy m ON m.region = h.region AND m.objectid = h.objectid AND m.isactive = 1
JOIN mun_hierarchy m2 ON m2.region = m.region AND m2.objectid = m.parentobjid AND m2.isactive = 1
JOIN addressobjects s ON s.region = m.region AND s.objectid = m.parentobjid AND s.isactive = 1
LEFT JOIN housetypes ht ON ht.id = h.housetype
LEFT JOIN addhousetypes a1 ON a1.id = h.addtype1
LEFT JOIN addhousetypes a2 ON a2.id = h.addtype2
WHERE h.isactive = 1),
cities AS (
    SELECT code, CASE WHEN code IS NOT NULL THEN CAST(code AS VARCHAR) ELSE zip_code END AS zip_code, city_name
    FROM city_indexes)
SELECT d.*, CASE WHEN d.h_objectid IS NOT NULL THEN c.city_name END AS city_name
FROM dir d LEFT JOIN cities c ON c.zip_code = d.zip_code
