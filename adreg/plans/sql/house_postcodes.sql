-- Postcode (type 5) of each house valid on 2024-10-30: latest startdate, then highest id.
SELECT region, objectid, value
FROM (
    SELECT *, row_number() OVER (PARTITION BY region, objectid ORDER BY startdate DESC, id DESC) AS rn
    FROM (SELECT DISTINCT * FROM houses_params
          WHERE typeid = 5 AND startdate <= DATE '2024-10-30' AND DATE '2024-10-30' <= enddate)
)
WHERE rn = 1
