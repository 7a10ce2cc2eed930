SELECT g.prodcode, a.ProdCodeId,
       bool_or(coalesce(g.dmdcode = a.dmdid, false)) AS by_id,
       bool_or(coalesce(g.productname = a.ProductName AND g.productname <> '', false)) AS by_name
FROM gold_prodcode g JOIN aurum_prodcode a
  ON a.dmdid IS NOT NULL AND a.dmdid <> ''
 AND (g.dmdcode = a.dmdid OR (g.productname = a.ProductName AND g.productname <> '' AND a.ProductName <> ''))
GROUP BY 1, 2
