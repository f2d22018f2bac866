-- All administrative edge rows of object 1000500 in region 50.
SELECT * FROM adm_hierarchy WHERE region = 50 AND objectid = 1000500
