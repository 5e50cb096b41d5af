SELECT report_date, cod_pedido_comprador, nota_fiscal, dt_abertura, entrega, total_filial_fup,
  venda_marketplace, CAST(2 * venda_marketplace AS DECIMAL(18,2)) AS venda_dobrada
FROM {query:reconcile_b2w}
WHERE status = 'mismatch' AND total_filial_fup = 2 * venda_marketplace
