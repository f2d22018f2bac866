-- Houses whose postcode on 2024-01-01 differs from the one on 2024-10-30.
WITH b AS (
    SELECT region, objectid, value FROM (
        SELECT *, row_number() OVER (PARTITION BY region, objectid ORDER BY startdate DESC, id DESC) AS rn
        FROM houses_params
        WHERE typeid = 5 AND startdate <= DATE '2024-01-01' AND DATE '2024-01-01' <= enddate) WHERE rn = 1),
a AS (
    SELECT region, objectid, value FROM (
        SELECT *, row_number() OVER (PARTITION BY region, objectid ORDER BY startdate DESC, id DESC) AS rn
        FROM houses_params
        WHERE typeid = 5 AND startdate <= DATE '2024-10-30' AND DATE '2024-10-30' <= enddate) WHERE rn = 1)
SELECT coalesce(b.region, a.region) AS region, coalesce(b.objectid, a.objectid) AS objectid,
       b.value AS value_before, a.value AS value_after
FROM b FULL OUTER JOIN a ON a.region = b.region AND a.objectid = b.objectid
WHERE b.value IS DISTINCT FROM a.value
