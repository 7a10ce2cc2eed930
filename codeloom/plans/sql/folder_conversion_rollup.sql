-- with: _read_rows
, per AS (
  SELECT m.list_path,
         (SELECT count(*) FROM read_rows r WHERE r.list_path = m.list_path AND r.readcode IS NOT NULL) AS original_count,
         (SELECT count(DISTINCT a.MedCodeId) FROM read_rows r JOIN aurum_medcode a ON r.readcode = a.CleansedReadCode
           WHERE r.list_path = m.list_path) AS converted
  FROM manifest m
), prefixes AS (
  SELECT list_path, original_count, converted,
         unnest(generate_series(0, len(string_split(list_path, '/')) - 1)) AS depth FROM per
)
SELECT array_to_string(string_split(list_path, '/')[1:depth], '/') AS folder, count(*) AS lists,
       sum(original_count)::BIGINT AS original_count, sum(converted)::BIGINT AS converted
FROM prefixes GROUP BY 1
