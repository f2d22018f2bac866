-- Distinct building type combinations per region.
SELECT DISTINCT region, housetype, addtype1, addtype2 FROM houses
ORDER BY region NULLS LAST, housetype NULLS LAST, addtype1 NULLS LAST, addtype2 NULLS LAST
