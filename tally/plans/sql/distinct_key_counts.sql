WITH {erp_orders},
joined AS (SELECT * FROM {query:reconcile_carrefour}),
metrics AS (
  SELECT report_date, 'erp_keys' AS metric, cod_pedido_comprador_num AS key FROM erp_orders WHERE marketplace = 'CARREFOUR'
  UNION SELECT report_date, 'raw_settlement_keys', numero_pedido FROM carrefour_ledger
  UNION SELECT report_date, 'settlement_keys', cod_pedido FROM {query:_carrefour_rated}
  UNION SELECT report_date, 'joined_erp_keys', cod_pedido_comprador_num FROM joined
  UNION SELECT report_date, 'joined_settlement_keys', cod_pedido FROM joined
  UNION SELECT report_date, 'paired_keys', cod_pedido FROM joined WHERE status IN ('matched', 'mismatch')
)
SELECT report_date,
  CAST(count(*) FILTER (WHERE metric = 'erp_keys' AND key IS NOT NULL) AS BIGINT) AS erp_keys,
  CAST(count(*) FILTER (WHERE metric = 'raw_settlement_keys' AND key IS NOT NULL) AS BIGINT) AS raw_settlement_keys,
  CAST(count(*) FILTER (WHERE metric = 'settlement_keys' AND key IS NOT NULL) AS BIGINT) AS settlement_keys,
  CAST(count(*) FILTER (WHERE metric = 'joined_erp_keys' AND key IS NOT NULL) AS BIGINT) AS joined_erp_keys,
  CAST(count(*) FILTER (WHERE metric = 'joined_settlement_keys' AND key IS NOT NULL) AS BIGINT) AS joined_settlement_keys,
  CAST(count(*) FILTER (WHERE metric = 'paired_keys' AND key IS NOT NULL) AS BIGINT) AS paired_keys
FROM metrics GROUP BY report_date
