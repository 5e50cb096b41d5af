SELECT * FROM (
  SELECT report_date, tipo_transacao,
    CASE WHEN regexp_full_match(numero_pedido, '[0-9]+(\.0+)?')
         THEN coalesce(nullif(ltrim(regexp_extract(numero_pedido, '^[0-9]+'), '0'), ''), '0')
         ELSE numero_pedido END AS numero_pedido,
    valor_transacao AS t1, valor_comissao_aplicado AS t2, valor_comissao_original AS t3, valor_repasse AS t4,
    CASE WHEN regexp_full_match(replace(valor_transacao, ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(valor_transacao, ',', '.') AS DECIMAL(18,2)) END AS v1,
    CASE WHEN regexp_full_match(replace(valor_comissao_aplicado, ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(valor_comissao_aplicado, ',', '.') AS DECIMAL(18,2)) END AS v2,
    CASE WHEN regexp_full_match(replace(valor_comissao_original, ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(valor_comissao_original, ',', '.') AS DECIMAL(18,2)) END AS v3,
    CASE WHEN regexp_full_match(replace(valor_repasse, ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(valor_repasse, ',', '.') AS DECIMAL(18,2)) END AS v4
  FROM viavarejo_ledger
)
WHERE NOT (t1 IS NOT NULL AND v1 IS NULL) AND NOT (t2 IS NOT NULL AND v2 IS NULL)
  AND NOT (t3 IS NOT NULL AND v3 IS NULL) AND NOT (t4 IS NOT NULL AND v4 IS NULL)
