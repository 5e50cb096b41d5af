SELECT report_date, cod_pedido_comprador, nota_fiscal, dt_abertura, nome_fantasia, data_pedido,
  ref_pedido, entrega, total_igual,
  CAST(venda_marketplace + frete_b2w_entrega AS DECIMAL(18,2)) AS venda_sem_frete,
  coalesce(cod_pedido_comprador IS NOT NULL AND entrega IS NOT NULL
           AND total_com_ipi = venda_marketplace + frete_b2w_entrega, false) AS igual_sem_frete
FROM {query:reconcile_b2w}
