-- with: _read_rows
SELECT r.list_path, a.SnomedCTConceptId AS snomed_concept, count(DISTINCT r.readcode) AS read_codes
FROM read_rows r JOIN aurum_medcode a ON r.readcode = a.CleansedReadCode
WHERE a.SnomedCTConceptId IS NOT NULL GROUP BY 1, 2
