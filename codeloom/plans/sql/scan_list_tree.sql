SELECT list_path, regexp_replace(list_path, '/[^/]*$', '') AS folder, regexp_extract(list_path, '[^/]*$') AS list_name,
       count(CASE WHEN line_no > 0 AND regexp_matches(regexp_replace(line, '\r+$', ''), '[^ \t\n\r\f\v]') THEN 1 END)::BIGINT
         AS data_lines
FROM list_lines
WHERE starts_with(list_path, 'read/') AND ends_with(list_path, '.txt') AND NOT ends_with(list_path, '_extra.txt')
  AND NOT regexp_matches(list_path, '^read/([^/]*/)*[._][^/]*/')
GROUP BY 1
