WITH {erp_orders},
erp_keys AS (
  SELECT DISTINCT p.marketplace, e.cod_pedido_comprador_num AS key, e.report_date AS erp_report_date
  FROM erp_orders e JOIN (VALUES
    ('b2w', 'B2W_NEW_API'), ('b2w', 'LOJAS AMERICANAS'), ('b2w', 'SHOPTIME'), ('b2w', 'SUBMARINO'),
    ('carrefour', 'CARREFOUR'), ('colombo', 'COLOMBO'), ('zoom', 'ZOOM')) p(marketplace, channel)
    ON e.marketplace = p.channel
  UNION
  SELECT DISTINCT 'viavarejo', cod_pedido_comprador_num, report_date FROM erp_orders
), zoom_kept AS (
  SELECT report_date, numero_pedido FROM {query:reconcile_zoom} WHERE line_no IS NOT NULL
), settled AS (
  SELECT DISTINCT marketplace, key, settlement_report_date FROM (
    SELECT 'b2w' AS marketplace, entrega AS key, report_date AS settlement_report_date FROM {query:pivot_b2w}
    UNION ALL SELECT 'carrefour', cod_pedido, report_date FROM {query:_carrefour_rated}
    UNION ALL SELECT 'colombo', numero_entrega, report_date FROM {query:_colombo_rated}
    UNION ALL SELECT 'viavarejo', numero_pedido, report_date FROM {query:net_settlement}
    UNION ALL SELECT 'zoom', numero_pedido, report_date FROM zoom_kept
  ) WHERE key IS NOT NULL AND key <> '-1'
)
SELECT s.marketplace, s.key, s.settlement_report_date, max(e.erp_report_date) AS erp_report_date,
  CAST(date_diff('day', CAST(max(e.erp_report_date) AS DATE), CAST(s.settlement_report_date AS DATE)) AS INTEGER) AS days_late
FROM settled s JOIN erp_keys e
  ON s.marketplace = e.marketplace AND s.key = e.key
  AND CAST(e.erp_report_date AS DATE) < CAST(s.settlement_report_date AS DATE)
WHERE NOT EXISTS (
  SELECT 1 FROM erp_keys x
  WHERE x.marketplace = s.marketplace AND x.key = s.key AND x.erp_report_date = s.settlement_report_date)
GROUP BY s.marketplace, s.key, s.settlement_report_date
