WITH flagged AS (
  SELECT report_date, cod_pedido_comprador, cod_pedido_comprador_num, nota_fiscal, dt_abertura,
    nome_fantasia, data_pedido, ref_pedido, entrega, total_igual,
    cod_pedido_comprador IS NULL AS faltando_em_erp, entrega IS NULL AS faltando_em_marketplace
  FROM {query:reconcile_b2w}
)
SELECT *, CAST(rank() OVER (ORDER BY total_igual, faltando_em_erp, faltando_em_marketplace,
  report_date NULLS FIRST, cod_pedido_comprador_num NULLS FIRST, entrega NULLS FIRST,
  cod_pedido_comprador NULLS FIRST, nota_fiscal NULLS FIRST, dt_abertura NULLS FIRST,
  nome_fantasia NULLS FIRST, data_pedido NULLS FIRST, ref_pedido NULLS FIRST) AS BIGINT) AS position
FROM flagged
