SELECT source, raw, id, id IS NOT NULL AS parse_ok
FROM (
  SELECT source, raw,
    CASE WHEN raw IS NULL THEN '-1'
         WHEN regexp_full_match(raw, '[0-9]+(\.0+)?')
         THEN coalesce(nullif(ltrim(regexp_extract(raw, '^[0-9]+'), '0'), ''), '0') END AS id
  FROM (
    SELECT DISTINCT 'b2w' AS source, entrega AS raw FROM b2w_ledger
    UNION SELECT DISTINCT 'zoom', numero_pedido FROM zoom_ledger WHERE numero_pedido IS NOT NULL
  )
)
