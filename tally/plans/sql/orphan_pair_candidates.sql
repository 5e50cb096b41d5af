WITH history AS (
  SELECT * FROM {query:b2w_history_reconcile}
), invoices AS (
  SELECT cod_pedido_comprador, nota_fiscal, dt_abertura, total_filial_fup FROM history WHERE status = 'erp_only'
  UNION ALL
  SELECT cod_pedido_comprador, nota_fiscal, dt_abertura, CAST(sum(total_filial_fup) AS DECIMAL(18,2))
  FROM {query:prepare_erp} WHERE cod_pedido_comprador = '' GROUP BY ALL
), payments AS (
  SELECT nome_fantasia, data_pedido, ref_pedido, entrega, venda_marketplace
  FROM history WHERE status = 'settlement_only' AND venda_marketplace > 0
)
SELECT cod_pedido_comprador, nota_fiscal, dt_abertura, nome_fantasia, data_pedido, ref_pedido, entrega, total_filial_fup,
       count(*) OVER (PARTITION BY nome_fantasia, data_pedido, ref_pedido, entrega) AS invoices_for_settlement,
       count(*) OVER (PARTITION BY cod_pedido_comprador, nota_fiscal, dt_abertura) AS settlements_for_invoice
FROM invoices JOIN payments ON total_filial_fup = venda_marketplace AND abs(date_diff('day', dt_abertura, data_pedido)) <= 1
