-- Row counts of the published directory tables.
SELECT 'house_directory' AS table_name, count(*) AS rows FROM (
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
WHERE h.isactive = 1
)
UNION ALL SELECT 'street_postcodes', count(*) FROM (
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
SELECT d.region, d.level, d.zip_code, d.typename, d.name, c.city_name AS city
FROM (SELECT DISTINCT region, level, zip_code, typename, name FROM dir) d
LEFT JOIN cities c ON c.zip_code = d.zip_code
)
UNION ALL SELECT 'streets_by_postcode', count(*) FROM (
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
    FROM city_indexes),
streets AS (SELECT DISTINCT region, level, zip_code, typename, name FROM dir)
SELECT s.region, c.city_name, s.zip_code, s.name
FROM (SELECT region, zip_code, string_agg(name, ', ' ORDER BY name) AS name FROM streets GROUP BY region, zip_code) s
LEFT JOIN cities c ON c.zip_code = s.zip_code
)
UNION ALL SELECT 'houses_by_street', count(*) FROM (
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
    FROM city_indexes),
labelled AS (SELECT *, replace(replace(replace(replace(
           coalesce(housenum, '') || ' ' || coalesce(housetype, '') || ' ' || coalesce(addtype1, '') || ' ' ||
           coalesce(addnum1, '') || ' ' || coalesce(addtype2, '') || ' ' || coalesce(addnum2, ''),
           '  ', ' '), '  ', ' '), '  ', ' '), '  ', ' ') AS label FROM dir)
SELECT l.region, c.city_name, l.zip_code, l.typename, l.name, replace(l.housenum, ' ,', ', ') AS housenum
FROM (SELECT region, zip_code, typename, name,
             string_agg(label, ',' ORDER BY housenum ASC NULLS LAST, label) AS housenum
      FROM labelled GROUP BY region, zip_code, typename, name) l
LEFT JOIN cities c ON c.zip_code = l.zip_code
)
