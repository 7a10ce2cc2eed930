SELECT CleansedReadCode AS readcode, SnomedCTConceptId AS snomed_concept, count(*) AS medcodes
FROM aurum_medcode WHERE CleansedReadCode IS NOT NULL AND SnomedCTConceptId IS NOT NULL GROUP BY 1, 2
