-- Houses with at least two distinct postcode rows valid on 2024-10-30.
SELECT region, objectid, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT DISTINCT * FROM houses_params
      WHERE typeid = 5 AND startdate <= DATE '2024-10-30' AND DATE '2024-10-30' <= enddate)
GROUP BY region, objectid
HAVING count(*) >= 2
