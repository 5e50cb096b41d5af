WITH other AS (
  SELECT report_date, numero_pedido, numero_entrega, data_pedido, n AS parcelas_total,
    CAST(coalesce(sum(v) FILTER (WHERE tipo_lancamento NOT IN ('Venda Marketplace', 'Comissão')), 0) AS DECIMAL(18,2)) AS other_entries
  FROM (
    SELECT report_date,
      CASE WHEN regexp_full_match(numero_pedido, '[0-9]+(\.0+)?')
           THEN coalesce(nullif(ltrim(regexp_extract(numero_pedido, '^[0-9]+'), '0'), ''), '0') ELSE numero_pedido END AS numero_pedido,
      CASE WHEN regexp_full_match(numero_entrega, '[0-9]+(\.0+)?')
           THEN coalesce(nullif(ltrim(regexp_extract(numero_entrega, '^[0-9]+'), '0'), ''), '0') ELSE numero_entrega END AS numero_entrega,
      data_pedido, tipo_lancamento, valor,
      CASE WHEN regexp_full_match(parcelas_total, '-?[0-9]+') THEN TRY_CAST(parcelas_total AS INTEGER) END AS n,
      CASE WHEN regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(regexp_replace(valor, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS v
    FROM colombo_ledger
    WHERE numero_entrega IS NOT NULL AND data_pedido IS NOT NULL AND parcelas_total IS NOT NULL
  ) WHERE tipo_lancamento IS NOT NULL AND n IS NOT NULL AND NOT (valor IS NOT NULL AND v IS NULL)
  GROUP BY report_date, numero_pedido, numero_entrega, data_pedido, n
)
SELECT r.report_date, r.numero_pedido, r.numero_entrega, r.data_pedido, r.parcelas_total,
  r.venda_marketplace, r.comissao, r.total, r.percentual_comissao, o.other_entries
FROM {query:_colombo_rated} r JOIN other o
  ON r.report_date = o.report_date AND r.numero_pedido IS NOT DISTINCT FROM o.numero_pedido
  AND r.numero_entrega = o.numero_entrega AND r.data_pedido = o.data_pedido AND r.parcelas_total = o.parcelas_total
