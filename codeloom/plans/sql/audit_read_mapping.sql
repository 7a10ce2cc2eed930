-- with: _read_rows
, codes AS (
  SELECT list_path, readcode, count(*) AS occ FROM read_rows WHERE readcode IS NOT NULL GROUP BY 1, 2
), fan AS (
  SELECT CleansedReadCode AS readcode, count(*) AS targets FROM aurum_medcode
  WHERE CleansedReadCode IS NOT NULL GROUP BY 1
), per AS (
  SELECT c.list_path, sum(occ) AS original_count, sum(coalesce(targets, 0)) AS converted,
         coalesce(string_agg(CASE WHEN targets IS NULL THEN c.readcode END, ';' ORDER BY c.readcode), '') AS missing_codes,
         coalesce(string_agg(CASE WHEN targets >= 2 THEN c.readcode END, ';' ORDER BY c.readcode), '') AS duplicated_codes,
         count(CASE WHEN targets IS NULL THEN 1 END) AS unmatched_count
  FROM codes c LEFT JOIN fan f USING (readcode) GROUP BY 1
)
SELECT m.list_path, regexp_extract(m.list_path, '[^/]*$') AS list_name,
       coalesce(original_count, 0)::BIGINT AS original_count, coalesce(converted, 0)::BIGINT AS converted,
       (coalesce(original_count, 0) - coalesce(converted, 0))::BIGINT AS not_converted,
       coalesce(missing_codes, '') AS missing_codes, coalesce(duplicated_codes, '') AS duplicated_codes,
       coalesce(unmatched_count, 0)::BIGINT AS unmatched_count
FROM manifest m LEFT JOIN per USING (list_path)
