SELECT report_date, cod_pedido_comprador, nota_fiscal, dt_abertura, numero_pedido, total_igual,
  coalesce(cod_pedido_comprador IS NOT NULL AND abs(total_com_ipi) = abs(valor_repasse), false) AS total_igual_repasse
FROM {query:reconcile_viavarejo}
