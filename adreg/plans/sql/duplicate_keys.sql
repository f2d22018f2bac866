-- Keys held by two or more rows, with the number of distinct rows among them.
WITH k AS (
    SELECT 'addressobjects' AS table_name, region, id AS key_id, count(*) AS copies, count(DISTINCT t) AS variants FROM addressobjects t GROUP BY region, id
    UNION ALL SELECT 'adm_hierarchy', region, id, count(*), count(DISTINCT t) FROM adm_hierarchy t GROUP BY region, id
    UNION ALL SELECT 'mun_hierarchy', region, id, count(*), count(DISTINCT t) FROM mun_hierarchy t GROUP BY region, id
    UNION ALL SELECT 'houses', region, id, count(*), count(DISTINCT t) FROM houses t GROUP BY region, id
    UNION ALL SELECT 'houses_params', region, id, count(*), count(DISTINCT t) FROM houses_params t GROUP BY region, id
    UNION ALL SELECT 'addr_obj_params', region, id, count(*), count(DISTINCT t) FROM addr_obj_params t GROUP BY region, id
    UNION ALL SELECT 'housetypes', NULL, id, count(*), count(DISTINCT t) FROM housetypes t GROUP BY id
    UNION ALL SELECT 'addhousetypes', NULL, id, count(*), count(DISTINCT t) FROM addhousetypes t GROUP BY id
    UNION ALL SELECT 'paramtypes', NULL, id, count(*), count(DISTINCT t) FROM paramtypes t GROUP BY id
    UNION ALL SELECT 'objectlevels', NULL, level, count(*), count(DISTINCT t) FROM objectlevels t GROUP BY level)
SELECT table_name, CAST(region AS BIGINT) AS region, key_id, copies, variants FROM k WHERE copies >= 2
