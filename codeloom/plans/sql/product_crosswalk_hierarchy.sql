WITH direct AS (
  SELECT DISTINCT g.prodcode, a.ProdCodeId FROM gold_prodcode g JOIN aurum_prodcode a
    ON g.dmdcode = a.dmdid WHERE g.dmdcode <> '' AND a.dmdid <> ''
), edges AS (
  SELECT APID, VPID FROM amps WHERE VPID IN (SELECT VPID FROM vmps)
), via AS (
  SELECT DISTINCT g.prodcode, a.ProdCodeId FROM gold_prodcode g, edges e, aurum_prodcode a
  WHERE (g.dmdcode = e.APID AND a.dmdid = e.VPID) OR (a.dmdid = e.APID AND g.dmdcode = e.VPID)
)
SELECT prodcode, ProdCodeId, 'direct' AS tier FROM direct
UNION ALL
SELECT prodcode, ProdCodeId, 'hierarchy' FROM via WHERE prodcode NOT IN (SELECT prodcode FROM direct)
