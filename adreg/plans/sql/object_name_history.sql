-- Each address object's versions in (startdate, id) order, with runs of equal type, name and level merged.
WITH v AS (
    SELECT DISTINCT region, objectid, id, typename, name, level, startdate, enddate FROM addressobjects
    WHERE startdate IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN row_number() OVER w > 1
                        AND lag(typename) OVER w IS NOT DISTINCT FROM typename
                        AND lag(name) OVER w IS NOT DISTINCT FROM name
                        AND lag(level) OVER w IS NOT DISTINCT FROM level
                   THEN 0 ELSE 1 END AS starts
    FROM v
    WINDOW w AS (PARTITION BY region, objectid
                 ORDER BY startdate NULLS FIRST, id NULLS FIRST, typename NULLS FIRST, name NULLS FIRST,
                          level NULLS FIRST, enddate NULLS FIRST)),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY region, objectid
                                ORDER BY startdate NULLS FIRST, id NULLS FIRST, typename NULLS FIRST,
                                         name NULLS FIRST, level NULLS FIRST, enddate NULLS FIRST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
    FROM marked)
SELECT region, objectid, seq, min(typename) AS typename, min(name) AS name, min(level) AS level,
       min(startdate) AS startdate, max(enddate) AS enddate, count(*) AS versions
FROM numbered
GROUP BY region, objectid, seq
