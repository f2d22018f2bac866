-- Every house version with type codes replaced by dictionary descriptions.
SELECT h.region, h.id, h.objectid, ht.descr AS housetype_descr, a1.descr AS addtype1_descr, a2.descr AS addtype2_descr
FROM houses h
LEFT JOIN (SELECT DISTINCT id, descr FROM housetypes) ht ON ht.id = h.housetype
LEFT JOIN (SELECT DISTINCT id, descr FROM addhousetypes) a1 ON a1.id = h.addtype1
LEFT JOIN (SELECT DISTINCT id, descr FROM addhousetypes) a2 ON a2.id = h.addtype2
