SELECT * FROM (
  SELECT 'gold_medcode' AS dictionary, 'repeated_readcode' AS "check",
         count(*) AS count FROM gold_medcode g
         WHERE (SELECT count(*) FROM gold_medcode h WHERE h.readcode = g.readcode) > 1
  UNION ALL SELECT 'aurum_medcode', 'null_readcode', count(*) FROM aurum_medcode WHERE CleansedReadCode IS NULL
  UNION ALL SELECT 'aurum_medcode', 'null_concept', count(*) FROM aurum_medcode WHERE SnomedCTConceptId IS NULL
  UNION ALL SELECT 'gold_prodcode', 'blank_dmd', count(*) FROM gold_prodcode WHERE coalesce(dmdcode, '') = ''
  UNION ALL SELECT 'gold_prodcode', 'unknown_dmd', count(*) FROM gold_prodcode WHERE coalesce(dmdcode, '') <> ''
         AND dmdcode NOT IN (SELECT APID FROM amps) AND dmdcode NOT IN (SELECT VPID FROM vmps)
  UNION ALL SELECT 'aurum_prodcode', 'blank_dmd', count(*) FROM aurum_prodcode WHERE coalesce(dmdid, '') = ''
  UNION ALL SELECT 'aurum_prodcode', 'unknown_dmd', count(*) FROM aurum_prodcode WHERE coalesce(dmdid, '') <> ''
         AND dmdid NOT IN (SELECT APID FROM amps) AND dmdid NOT IN (SELECT VPID FROM vmps)
  UNION ALL SELECT 'amps', 'orphan_vpid', count(*) FROM amps WHERE VPID NOT IN (SELECT VPID FROM vmps)
) WHERE count > 0
