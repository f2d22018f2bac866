-- Current objects with their OKATO, OKTMO and KLADR codes valid on 2024-10-30.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY region, objectid, typeid ORDER BY startdate DESC, id DESC) AS rn
    FROM addr_obj_params
    WHERE typeid IN (6, 7, 10) AND startdate <= DATE '2024-10-30' AND DATE '2024-10-30' <= enddate)
SELECT c.region, c.objectid,
       max(CASE WHEN r.typeid = 6 THEN r.value END) AS okato,
       max(CASE WHEN r.typeid = 7 THEN r.value END) AS oktmo,
       max(CASE WHEN r.typeid = 10 THEN r.value END) AS kladr
FROM (SELECT DISTINCT region, objectid FROM addressobjects WHERE isactive = 1) c
LEFT JOIN r ON r.region = c.region AND r.objectid = c.objectid AND r.rn = 1
GROUP BY c.region, c.objectid
