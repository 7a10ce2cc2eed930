-- with: _read_rows
SELECT DISTINCT r.list_path, r.readcode, t.target_count, t.medcodes
FROM read_rows r JOIN (
  SELECT CleansedReadCode AS readcode, count(*) AS target_count,
         string_agg(MedCodeId, ';' ORDER BY MedCodeId) AS medcodes
  FROM aurum_medcode WHERE CleansedReadCode IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
) t USING (readcode)
