-- Ranges of house numbers by street, side and postcode; a number found without the postcode ends a range.
WITH d AS (
    SELECT DISTINCT h.region, h.objectid, m.parentobjid AS street, p.value AS zip,
           regexp_extract(h.housenum, '^ *([0-9]+)', 1) AS digits
    FROM houses h
    JOIN houses_params p ON p.region = h.region AND p.objectid = h.objectid AND p.typeid = 5
         AND p.startdate <= DATE '2024-10-30' AND DATE '2024-10-30' <= p.enddate
    JOIN mun_hierarchy m ON m.region = h.region AND m.objectid = h.objectid AND m.isactive = 1
    JOIN mun_hierarchy m2 ON m2.region = m.region AND m2.objectid = m.parentobjid AND m2.isactive = 1
    JOIN addressobjects s ON s.region = m.region AND s.objectid = m.parentobjid AND s.isactive = 1
    WHERE h.isactive = 1 AND p.value <> ''),
n AS (SELECT region, objectid, street, zip, CAST(digits AS BIGINT) AS num FROM d WHERE length(digits) BETWEEN 1 AND 9),
-- A range starts where the number before on that side lacks the postcode.
held AS (SELECT DISTINCT region, street, num % 2 AS odd, num, zip FROM n),
before AS (
    SELECT region, street, num, lag(num) OVER (PARTITION BY region, street, odd ORDER BY num) AS previous
    FROM (SELECT DISTINCT region, street, odd, num FROM held)),
starts AS (
    SELECT held.*, NOT EXISTS (
        SELECT 1 FROM held o WHERE o.region = held.region AND o.street = held.street AND o.zip = held.zip
        AND o.num = b.previous) AS first
    FROM held JOIN before b ON b.region = held.region AND b.street = held.street AND b.num = held.num),
ranges AS (
    SELECT region, street, odd, num, zip,
           max(CASE WHEN first THEN num END) OVER (PARTITION BY region, street, odd, zip ORDER BY num) AS number_from
    FROM starts),
named AS (
    SELECT region, objectid, typename, name,
           row_number() OVER (PARTITION BY region, objectid ORDER BY startdate DESC, id DESC) AS rn
    FROM addressobjects WHERE isactive = 1)
SELECT r.region, r.street AS addr_objectid, s.typename, s.name, CASE WHEN r.odd = 0 THEN 'even' ELSE 'odd' END AS side,
       r.zip AS zip_code, r.number_from, max(r.num) AS number_to, count(DISTINCT n.objectid) AS houses
FROM ranges r JOIN n ON n.region = r.region AND n.street = r.street AND n.zip = r.zip AND n.num = r.num
JOIN named s ON s.region = r.region AND s.objectid = r.street AND s.rn = 1
GROUP BY ALL
