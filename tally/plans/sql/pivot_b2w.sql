SELECT report_date, nome_fantasia, dp AS data_pedido, ref_pedido, ent AS entrega,
  CAST(coalesce(sum(v) FILTER (WHERE lancamento = 'Venda Marketplace'), 0) AS DECIMAL(18,2)) AS venda_marketplace,
  CAST(coalesce(sum(v) FILTER (WHERE lancamento = 'Frete B2W Entrega'), 0) AS DECIMAL(18,2)) AS frete_b2w_entrega,
  CAST(coalesce(sum(v) FILTER (WHERE lancamento = 'Comissão'), 0) AS DECIMAL(18,2)) AS comissao,
  CAST(coalesce(sum(v) FILTER (WHERE lancamento NOT IN ('Venda Marketplace', 'Frete B2W Entrega', 'Comissão')), 0) AS DECIMAL(18,2)) AS other_entries
FROM {query:_b2w_kept} GROUP BY report_date, nome_fantasia, dp, ref_pedido, ent
