SELECT a.SnomedCTConceptId AS snomed_concept, g.medcode, count(DISTINCT g.readcode) AS via
FROM aurum_medcode a JOIN gold_medcode g ON a.CleansedReadCode = g.readcode
WHERE a.SnomedCTConceptId IS NOT NULL GROUP BY 1, 2
