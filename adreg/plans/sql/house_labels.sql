-- Printable label of every house version, spaces squeezed in four passes.
SELECT h.region, h.id, h.objectid,
       replace(replace(replace(replace(
           coalesce(h.housenum, '') || ' ' || coalesce(ht.descr, '') || ' ' || coalesce(a1.descr, '') || ' ' ||
           coalesce(h.addnum1, '') || ' ' || coalesce(a2.descr, '') || ' ' || coalesce(h.addnum2, ''),
           '  ', ' '), '  ', ' '), '  ', ' '), '  ', ' ') AS label
FROM houses h
LEFT JOIN (SELECT DISTINCT id, descr FROM housetypes) ht ON ht.id = h.housetype
LEFT JOIN (SELECT DISTINCT id, descr FROM addhousetypes) a1 ON a1.id = h.addtype1
LEFT JOIN (SELECT DISTINCT id, descr FROM addhousetypes) a2 ON a2.id = h.addtype2
