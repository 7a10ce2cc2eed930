-- with: _read_rows
SELECT list_path, readcode, min(line_no) AS first_line, count(*) AS occurrences
FROM read_rows WHERE readcode IS NOT NULL GROUP BY 1, 2
