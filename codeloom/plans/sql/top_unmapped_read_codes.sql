-- with: _read_rows
, unmapped AS (
  SELECT readcode, count(DISTINCT list_path) AS lists FROM read_rows
  WHERE readcode IS NOT NULL
    AND readcode NOT IN (SELECT CleansedReadCode FROM aurum_medcode WHERE CleansedReadCode IS NOT NULL)
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY lists DESC, readcode) AS INTEGER) AS rank, readcode, lists
FROM unmapped ORDER BY lists DESC, readcode LIMIT 100
