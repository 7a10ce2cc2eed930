WITH per_file AS (
  SELECT list_path, count(CASE WHEN line_no > 0 AND regexp_matches(regexp_replace(line, '\r+$', ''), '[^ \t\n\r\f\v]') THEN 1 END) AS data_lines
  FROM list_lines GROUP BY 1
)
SELECT regexp_replace(list_path, '/?[^/]*$', '') AS folder, count(*) AS files,
       sum(data_lines)::BIGINT AS data_lines, count(CASE WHEN data_lines = 0 THEN 1 END) AS empty_files
FROM per_file GROUP BY 1
