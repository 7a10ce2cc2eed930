SELECT fanout, count(*) AS codes FROM (
  SELECT g.readcode, (SELECT count(*) FROM aurum_medcode a WHERE a.CleansedReadCode = g.readcode) AS fanout
  FROM (SELECT DISTINCT readcode FROM gold_medcode) g
) GROUP BY 1
