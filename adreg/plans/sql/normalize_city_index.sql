-- City lookup with zip_code set to the decimal text of code where code is present.
SELECT code, CASE WHEN code IS NOT NULL THEN CAST(code AS VARCHAR) ELSE zip_code END AS zip_code, city_name
FROM city_indexes
