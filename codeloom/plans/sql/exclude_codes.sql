-- with: _read_rows
SELECT list_path, line_no, readcode FROM read_rows
WHERE readcode IS NOT NULL AND readcode NOT IN (
  SELECT readcode FROM read_rows WHERE readcode IS NOT NULL
    AND list_path = (SELECT min(list_path) FROM manifest))
