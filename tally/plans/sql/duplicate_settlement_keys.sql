WITH keyed AS (
  SELECT 'b2w' AS source, report_date,
    CASE WHEN entrega IS NULL THEN '-1' WHEN regexp_full_match(entrega, '[0-9]+(\.0+)?')
         THEN coalesce(nullif(ltrim(regexp_extract(entrega, '^[0-9]+'), '0'), ''), '0') END AS key
  FROM b2w_ledger
  UNION ALL
  SELECT 'carrefour', report_date, split_part(numero_pedido, '-', 1) FROM carrefour_ledger
  UNION ALL
  SELECT 'colombo', report_date,
    CASE WHEN regexp_full_match(numero_entrega, '[0-9]+(\.0+)?')
         THEN coalesce(nullif(ltrim(regexp_extract(numero_entrega, '^[0-9]+'), '0'), ''), '0') ELSE numero_entrega END
  FROM colombo_ledger
  UNION ALL
  SELECT 'viavarejo', report_date,
    CASE WHEN regexp_full_match(numero_pedido, '[0-9]+(\.0+)?')
         THEN coalesce(nullif(ltrim(regexp_extract(numero_pedido, '^[0-9]+'), '0'), ''), '0') ELSE numero_pedido END
  FROM viavarejo_ledger
  UNION ALL
  SELECT 'zoom', report_date,
    CASE WHEN regexp_full_match(numero_pedido, '[0-9]+(\.0+)?')
         THEN coalesce(nullif(ltrim(regexp_extract(numero_pedido, '^[0-9]+'), '0'), ''), '0') END
  FROM zoom_ledger
)
SELECT source, report_date, key, CAST(count(*) AS BIGINT) AS lines
FROM keyed WHERE key IS NOT NULL GROUP BY source, report_date, key HAVING count(*) > 1
