SELECT report_date, cod_pedido_comprador, nota_fiscal, dt_abertura, nome_fantasia, data_pedido,
  ref_pedido, entrega, cod_pedido_comprador IS NOT NULL AS has_erp, entrega IS NOT NULL AS has_settlement
FROM {query:reconcile_b2w}
