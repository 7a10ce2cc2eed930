-- with: _dmd_rows
, conv AS (
  SELECT r.list_path, count(DISTINCT a.ProdCodeId) AS converted
  FROM dmd_rows r JOIN aurum_prodcode a ON r.dmdcode = a.dmdid GROUP BY 1
), n AS (
  SELECT list_path, count(*) AS n FROM dmd_rows WHERE dmdcode IS NOT NULL GROUP BY 1
)
SELECT m.list_path, regexp_extract(m.list_path, '[^/]*$') AS list_name,
       coalesce(c.converted, 0)::BIGINT AS converted,
       (coalesce(n.n, 0) - coalesce(c.converted, 0))::BIGINT AS not_converted
FROM manifest m LEFT JOIN conv c USING (list_path) LEFT JOIN n USING (list_path)
