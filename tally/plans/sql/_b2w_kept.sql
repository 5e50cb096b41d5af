SELECT * FROM (
  SELECT report_date, nome_fantasia, ref_pedido, lancamento, valor,
    CASE WHEN regexp_full_match(replace(replace(valor, '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(replace(replace(valor, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS v,
    CASE WHEN regexp_full_match(data_pedido, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(data_pedido, '%d/%m/%Y') AS DATE) END AS dp,
    CASE WHEN entrega IS NULL THEN '-1'
         WHEN regexp_full_match(entrega, '[0-9]+(\.0+)?')
         THEN coalesce(nullif(ltrim(regexp_extract(entrega, '^[0-9]+'), '0'), ''), '0') END AS ent
  FROM b2w_ledger
  WHERE nome_fantasia IS NOT NULL AND data_pedido IS NOT NULL
) WHERE lancamento IS NOT NULL AND ent IS NOT NULL AND dp IS NOT NULL AND NOT (valor IS NOT NULL AND v IS NULL)
