-- Each house's postcode versions in (startdate, id) order, with runs of equal values merged.
WITH v AS (
    SELECT DISTINCT region, objectid, id, value, startdate, enddate FROM houses_params
    WHERE typeid = 5 AND startdate IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(value) OVER w IS NOT DISTINCT FROM value
                   THEN 0 ELSE 1 END AS starts
    FROM v
    WINDOW w AS (PARTITION BY region, objectid
                 ORDER BY startdate NULLS FIRST, id NULLS FIRST, value NULLS FIRST, enddate NULLS FIRST)),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY region, objectid
                                ORDER BY startdate NULLS FIRST, id NULLS FIRST, value NULLS FIRST, enddate NULLS FIRST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
    FROM marked)
SELECT region, objectid, seq, min(value) AS value, min(startdate) AS startdate, max(enddate) AS enddate,
       count(*) AS versions
FROM numbered
GROUP BY region, objectid, seq
