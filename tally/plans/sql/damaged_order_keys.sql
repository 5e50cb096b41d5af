WITH history AS MATERIALIZED (SELECT * FROM {query:b2w_history_reconcile}),
erp AS (
  SELECT cod_pedido_comprador_num AS erp_key, CAST(sum(total_filial_fup) AS DECIMAL(18,2)) AS erp_total
  FROM history WHERE status = 'erp_only' GROUP BY ALL
), settled AS (
  SELECT entrega AS settlement_key, CAST(sum(venda_marketplace) AS DECIMAL(18,2)) AS settlement_total
  FROM history WHERE status = 'settlement_only' AND entrega <> '-1' GROUP BY ALL
)
SELECT *, erp_total = settlement_total AS same_total
FROM erp JOIN settled ON levenshtein(erp_key, settlement_key) = 1
