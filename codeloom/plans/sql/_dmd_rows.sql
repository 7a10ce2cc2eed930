-- dm+d list rows bound by each file's header (dmd/**/*.txt, no '.'/'_' folders).
WITH files AS (
  SELECT list_path, line_no, regexp_replace(line, '\r+$', '') AS text
  FROM list_lines
  WHERE starts_with(list_path, 'dmd/') AND ends_with(list_path, '.txt')
    AND NOT regexp_matches(list_path, '^dmd/([^/]*/)*[._][^/]*/')
), hdr AS (
  SELECT list_path, string_split(regexp_replace(text, '^' || chr(65279), ''), chr(9)) AS h
  FROM files WHERE line_no = 0
), dmd_rows AS (
  SELECT f.list_path, f.line_no,
         nullif(string_split(f.text, chr(9))[list_position(h, 'dmdcode')], '') AS dmdcode
  FROM files f LEFT JOIN hdr USING (list_path)
  WHERE f.line_no > 0 AND regexp_matches(f.text, '[^ \t\n\r\f\v]')
), manifest AS (
  SELECT DISTINCT list_path FROM files
)
