SELECT marketplace, report_date, cod_pedido_comprador, nota_fiscal, dt_abertura, order_key,
  erp_amount, settlement_amount, CAST(erp_amount - settlement_amount AS DECIMAL(18,2)) AS difference
FROM {query:_all_reconciled} WHERE status = 'mismatch'
