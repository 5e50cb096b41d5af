SELECT raw,
  CASE WHEN regexp_full_match(raw, '[0-9]+(\.0+)?')
       THEN coalesce(nullif(ltrim(regexp_extract(raw, '^[0-9]+'), '0'), ''), '0') ELSE raw END AS id
FROM (
  SELECT numero_pedido AS raw FROM colombo_ledger UNION SELECT numero_entrega FROM colombo_ledger
  UNION SELECT numero_pedido FROM viavarejo_ledger
) WHERE raw IS NOT NULL
