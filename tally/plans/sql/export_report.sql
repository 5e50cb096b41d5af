SELECT report_date, cod_pedido_comprador, cod_pedido_comprador_num, marketplace, nota_fiscal,
  strftime(dt_abertura, '%d/%m/%Y') AS dt_abertura,
  translate(format('{:,.2f}', total_com_ipi), ',.', '.,') AS total_com_ipi,
  translate(format('{:,.2f}', frete), ',.', '.,') AS frete,
  translate(format('{:,.2f}', total_filial_fup), ',.', '.,') AS total_filial_fup,
  nome_fantasia, strftime(data_pedido, '%d/%m/%Y') AS data_pedido, ref_pedido, entrega,
  translate(format('{:,.2f}', venda_marketplace), ',.', '.,') AS venda_marketplace,
  translate(format('{:,.2f}', frete_b2w_entrega), ',.', '.,') AS frete_b2w_entrega,
  translate(format('{:,.2f}', comissao), ',.', '.,') AS comissao,
  CASE WHEN total_igual THEN 'True' ELSE 'False' END AS total_igual,
  status
FROM {query:reconcile_b2w}
