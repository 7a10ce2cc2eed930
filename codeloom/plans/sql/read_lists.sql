-- with: _read_rows
SELECT list_path, line_no, readcode, readterm, medcode FROM read_rows
