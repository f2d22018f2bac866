-- Current houses per region and how many have a non-empty postcode on 2024-10-30.
WITH hp AS (
    SELECT region, objectid, value FROM (
        SELECT *, row_number() OVER (PARTITION BY region, objectid ORDER BY startdate DESC, id DESC) AS rn
        FROM houses_params
        WHERE typeid = 5 AND startdate <= DATE '2024-10-30' AND DATE '2024-10-30' <= enddate) WHERE rn = 1),
cur AS (SELECT DISTINCT region, objectid FROM houses WHERE isactive = 1)
SELECT c.region, count(*) AS houses,
       count(*) FILTER (WHERE hp.value IS NOT NULL AND hp.value <> '') AS with_postcode,
       count(*) - count(*) FILTER (WHERE hp.value IS NOT NULL AND hp.value <> '') AS without_postcode
FROM cur c LEFT JOIN hp ON hp.region = c.region AND hp.objectid = c.objectid
GROUP BY c.region
