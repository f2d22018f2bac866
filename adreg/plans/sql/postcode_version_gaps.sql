-- Consecutive postcode versions of a house (by startdate, id, enddate) whose start is not the previous end.
WITH v AS (
    SELECT DISTINCT region, objectid, id, startdate, enddate FROM houses_params
    WHERE typeid = 5 AND startdate IS NOT NULL AND enddate IS NOT NULL),
paired AS (
    SELECT region, objectid, lag(id) OVER w AS id_before, id AS id_after, lag(enddate) OVER w AS end_before,
           startdate AS start_after, row_number() OVER w AS rn
    FROM v
    WINDOW w AS (PARTITION BY region, objectid ORDER BY startdate NULLS FIRST, id NULLS FIRST, enddate NULLS FIRST))
SELECT region, objectid, id_before, id_after, end_before, start_after,
       CAST(start_after - end_before AS BIGINT) AS days,
       CASE WHEN start_after > end_before THEN 'gap' ELSE 'overlap' END AS kind
FROM paired
WHERE rn > 1 AND start_after <> end_before
