-- with: _read_rows
, pairs AS (
  SELECT DISTINCT r.list_path, a.MedCodeId FROM read_rows r JOIN aurum_medcode a ON r.readcode = a.CleansedReadCode
), codes AS (
  SELECT list_path, readcode, count(*) AS occ FROM read_rows WHERE readcode IS NOT NULL GROUP BY 1, 2
), fan AS (
  SELECT CleansedReadCode AS readcode, count(*) AS targets FROM aurum_medcode GROUP BY 1
)
SELECT m.list_path, regexp_extract(m.list_path, '[^/]*$') AS list_name,
       (SELECT count(*) FROM pairs p WHERE p.list_path = m.list_path) AS converted,
       coalesce((SELECT sum(occ) FROM codes c WHERE c.list_path = m.list_path), 0)::BIGINT
         - (SELECT count(*) FROM pairs p WHERE p.list_path = m.list_path) AS not_converted,
       coalesce((SELECT string_agg(c.readcode, ';' ORDER BY c.readcode) FROM codes c LEFT JOIN fan f USING (readcode)
                 WHERE c.list_path = m.list_path AND f.targets IS NULL), '') AS missing_codes,
       coalesce((SELECT string_agg(c.readcode, ';' ORDER BY c.readcode) FROM codes c JOIN fan f USING (readcode)
                 WHERE c.list_path = m.list_path AND f.targets >= 2), '') AS duplicated_codes
FROM manifest m ORDER BY list_name, m.list_path
