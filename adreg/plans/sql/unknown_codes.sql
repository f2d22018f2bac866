-- Codes used in the register that their dictionary lacks.
SELECT 'houses.housetype' AS column_name, housetype AS code, count(*) AS rows FROM houses
WHERE housetype IS NOT NULL AND housetype NOT IN (SELECT id FROM housetypes WHERE id IS NOT NULL) GROUP BY housetype
UNION ALL
SELECT 'houses.addtype1', addtype1, count(*) FROM houses
WHERE addtype1 IS NOT NULL AND addtype1 NOT IN (SELECT id FROM addhousetypes WHERE id IS NOT NULL) GROUP BY addtype1
UNION ALL
SELECT 'houses.addtype2', addtype2, count(*) FROM houses
WHERE addtype2 IS NOT NULL AND addtype2 NOT IN (SELECT id FROM addhousetypes WHERE id IS NOT NULL) GROUP BY addtype2
UNION ALL
SELECT 'houses_params.typeid', typeid, count(*) FROM houses_params
WHERE typeid IS NOT NULL AND typeid NOT IN (SELECT id FROM paramtypes WHERE id IS NOT NULL) GROUP BY typeid
UNION ALL
SELECT 'addr_obj_params.typeid', typeid, count(*) FROM addr_obj_params
WHERE typeid IS NOT NULL AND typeid NOT IN (SELECT id FROM paramtypes WHERE id IS NOT NULL) GROUP BY typeid
UNION ALL
SELECT 'addressobjects.level', level, count(*) FROM addressobjects
WHERE level IS NOT NULL AND level NOT IN (SELECT level FROM objectlevels WHERE level IS NOT NULL) GROUP BY level
