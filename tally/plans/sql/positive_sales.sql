SELECT report_date, ref_pedido, entrega,
  CAST(sum(venda_marketplace) AS DECIMAL(18,2)) AS venda_marketplace,
  CAST(sum(frete_b2w_entrega) AS DECIMAL(18,2)) AS frete_b2w_entrega,
  CAST(sum(venda_marketplace) + sum(frete_b2w_entrega) AS DECIMAL(18,2)) AS total
FROM {query:pivot_b2w}
GROUP BY report_date, ref_pedido, entrega
HAVING sum(venda_marketplace) > 0
