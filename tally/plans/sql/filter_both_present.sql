SELECT 'carrefour' AS marketplace, report_date, cod_pedido_comprador, nota_fiscal, dt_abertura,
  cod_pedido AS settlement_key, total_igual
FROM {query:reconcile_carrefour} WHERE cod_pedido_comprador IS NOT NULL AND cod_pedido IS NOT NULL
UNION ALL
SELECT 'colombo', report_date, cod_pedido_comprador, nota_fiscal, dt_abertura, numero_entrega, total_igual
FROM {query:reconcile_colombo} WHERE cod_pedido_comprador IS NOT NULL AND numero_entrega IS NOT NULL
