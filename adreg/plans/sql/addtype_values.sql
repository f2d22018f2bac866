-- Distinct second additional building type codes.
SELECT DISTINCT addtype2 FROM houses ORDER BY addtype2 NULLS LAST
