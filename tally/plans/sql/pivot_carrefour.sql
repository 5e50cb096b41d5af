SELECT r.report_date, r.cod_pedido, r.valor_do_pedido, r.valor_do_envio_do_pedido, r.taxas_de_comissao,
  o.other_entries, r.percentual_comissao_sem_frete, r.percentual_comissao_com_frete
FROM {query:_carrefour_rated} r JOIN {query:_carrefour_other} o USING (report_date, cod_pedido)
