-- with: _read_rows
SELECT r.readcode, count(DISTINCT r.list_path) AS lists, count(*) AS rows,
       coalesce(max(f.targets), 0) AS aurum_targets
FROM read_rows r LEFT JOIN (
  SELECT CleansedReadCode AS readcode, count(*) AS targets FROM aurum_medcode GROUP BY 1
) f USING (readcode)
WHERE r.readcode IS NOT NULL GROUP BY 1
