WITH lines AS (
  SELECT report_date,
    CASE WHEN regexp_full_match(numero_pedido, '[0-9]+(\.0+)?')
         THEN coalesce(nullif(ltrim(regexp_extract(numero_pedido, '^[0-9]+'), '0'), ''), '0')
         ELSE numero_pedido END AS numero_pedido,
    CASE WHEN regexp_full_match(numero_entrega, '[0-9]+(\.0+)?')
         THEN coalesce(nullif(ltrim(regexp_extract(numero_entrega, '^[0-9]+'), '0'), ''), '0')
         ELSE numero_entrega END AS numero_entrega,
    data_pedido, parcelas_total AS n_text, tipo_lancamento, valor,
    CASE WHEN regexp_full_match(parcelas_total, '-?[0-9]+') THEN TRY_CAST(parcelas_total AS INTEGER) END AS n,
    CASE WHEN regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_replace(valor, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS v
  FROM colombo_ledger
  WHERE numero_entrega IS NOT NULL AND data_pedido IS NOT NULL AND parcelas_total IS NOT NULL
), settled AS (
  SELECT report_date, numero_pedido, numero_entrega, data_pedido, n AS parcelas_total,
    CAST(coalesce(sum(v) FILTER (WHERE tipo_lancamento = 'Venda Marketplace'), 0) AS DECIMAL(18,2)) AS venda_marketplace,
    CAST(coalesce(sum(v) FILTER (WHERE tipo_lancamento = 'Comissão'), 0) AS DECIMAL(18,2)) AS comissao
  FROM lines
  WHERE tipo_lancamento IS NOT NULL AND n IS NOT NULL AND NOT (valor IS NOT NULL AND v IS NULL)
  GROUP BY report_date, numero_pedido, numero_entrega, data_pedido, n
), rated AS (
  SELECT *, CAST(venda_marketplace * parcelas_total AS DECIMAL(18,2)) AS total,
    CAST(round_even(abs(CAST(comissao * 100 AS HUGEINT)) / nullif(abs(CAST(venda_marketplace * 100 AS HUGEINT)), 0), 4) AS DECIMAL(24,4)) AS percentual_comissao
  FROM settled
)
SELECT * FROM rated
