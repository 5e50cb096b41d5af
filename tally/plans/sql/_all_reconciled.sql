SELECT 'b2w' AS marketplace, report_date, cod_pedido_comprador, cod_pedido_comprador_num AS order_key,
  marketplace AS channel, nota_fiscal, dt_abertura, total_com_ipi, total_filial_fup AS erp_amount,
  venda_marketplace AS settlement_amount, entrega AS settlement_key, total_igual, status,
  cod_pedido_comprador IS NOT NULL AS has_erp, entrega IS NOT NULL AS has_settlement
FROM {query:reconcile_b2w}
UNION ALL
SELECT 'carrefour', report_date, cod_pedido_comprador, cod_pedido_comprador_num, marketplace, nota_fiscal,
  dt_abertura, total_com_ipi, total_filial_fup,
  CAST(valor_do_pedido + valor_do_envio_do_pedido AS DECIMAL(18,2)), cod_pedido, total_igual, status,
  cod_pedido_comprador IS NOT NULL, cod_pedido IS NOT NULL
FROM {query:reconcile_carrefour}
UNION ALL
SELECT 'colombo', report_date, cod_pedido_comprador, cod_pedido_comprador_num, marketplace, nota_fiscal,
  dt_abertura, total_com_ipi, total_filial_fup, total, numero_entrega, total_igual, status,
  cod_pedido_comprador IS NOT NULL, numero_entrega IS NOT NULL
FROM {query:reconcile_colombo}
UNION ALL
SELECT 'viavarejo', report_date, cod_pedido_comprador, cod_pedido_comprador_num, marketplace, nota_fiscal,
  dt_abertura, total_com_ipi, total_filial_fup, valor_transacao, numero_pedido, total_igual, status,
  cod_pedido_comprador IS NOT NULL, true
FROM {query:reconcile_viavarejo}
UNION ALL
SELECT 'zoom', report_date, cod_pedido_comprador, cod_pedido_comprador_num, marketplace, nota_fiscal,
  dt_abertura, total_com_ipi, total_filial_fup, valor_ciclo, numero_pedido, total_igual, status,
  cod_pedido_comprador IS NOT NULL, line_no IS NOT NULL
FROM {query:reconcile_zoom}
