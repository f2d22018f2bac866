-- One row per house with the latest valid value of each attribute type 1-8 in its own column.
WITH v AS (
    SELECT *, row_number() OVER (PARTITION BY region, objectid, typeid ORDER BY startdate DESC, id DESC) AS rn
    FROM houses_params
    WHERE typeid BETWEEN 1 AND 8 AND startdate <= DATE '2024-10-30' AND DATE '2024-10-30' <= enddate)
SELECT region, objectid,
       max(CASE WHEN typeid = 1 THEN value END) AS ifns_fl,
       max(CASE WHEN typeid = 2 THEN value END) AS ifns_ul,
       max(CASE WHEN typeid = 3 THEN value END) AS terr_ifns_fl,
       max(CASE WHEN typeid = 4 THEN value END) AS terr_ifns_ul,
       max(CASE WHEN typeid = 5 THEN value END) AS postcode,
       max(CASE WHEN typeid = 6 THEN value END) AS okato,
       max(CASE WHEN typeid = 7 THEN value END) AS oktmo,
       max(CASE WHEN typeid = 8 THEN value END) AS cadastral
FROM v WHERE rn = 1
GROUP BY region, objectid
