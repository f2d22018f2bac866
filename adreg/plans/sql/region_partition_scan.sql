-- All house attribute rows of region 50.
SELECT * FROM houses_params WHERE region = 50
