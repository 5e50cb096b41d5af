SELECT report_date, numero_pedido,
  CAST(count(*) FILTER (WHERE tipo_transacao = 'CANCELAMENTO') AS BIGINT) AS cancel_lines,
  coalesce(bool_or(tipo_transacao = 'VENDA'), false) AS has_sale,
  CAST(coalesce(sum(v1), 0) AS DECIMAL(18,2)) AS valor_transacao,
  CAST(coalesce(sum(v4), 0) AS DECIMAL(18,2)) AS valor_repasse
FROM {query:_viavarejo_lines}
GROUP BY report_date, numero_pedido
HAVING count(*) FILTER (WHERE tipo_transacao = 'CANCELAMENTO') > 0
