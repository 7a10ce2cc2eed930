-- with: _read_rows
, per AS (
  SELECT r.list_path, count(*) AS original_count,
         sum((SELECT count(*) FROM aurum_medcode a WHERE a.CleansedReadCode = r.readcode)) AS converted_rows
  FROM (SELECT DISTINCT list_path, readcode FROM read_rows WHERE readcode IS NOT NULL) r GROUP BY 1
), occ AS (
  SELECT list_path, count(*) AS n FROM read_rows WHERE readcode IS NOT NULL GROUP BY 1
)
SELECT m.list_path, coalesce(o.n, 0)::BIGINT AS original_count, coalesce(p.converted_rows, 0)::BIGINT AS converted,
       (coalesce(o.n, 0) - coalesce(p.converted_rows, 0))::BIGINT AS not_converted
FROM manifest m LEFT JOIN per p USING (list_path) LEFT JOIN occ o USING (list_path)
