WITH settled AS (
  SELECT 'b2w' AS marketplace, report_date, entrega AS key FROM {query:reconcile_b2w} WHERE entrega IS NOT NULL
  UNION SELECT 'carrefour', report_date, cod_pedido FROM {query:reconcile_carrefour} WHERE cod_pedido IS NOT NULL
  UNION SELECT 'colombo', report_date, numero_entrega FROM {query:reconcile_colombo} WHERE numero_entrega IS NOT NULL
  UNION SELECT 'viavarejo', report_date, numero_pedido FROM {query:reconcile_viavarejo} WHERE numero_pedido IS NOT NULL
  UNION SELECT 'zoom', report_date, numero_pedido FROM {query:reconcile_zoom} WHERE numero_pedido IS NOT NULL
), owned AS (
  SELECT CASE WHEN marketplace IN ('CARREFOUR', 'COLOMBO', 'VIAVAREJO', 'ZOOM') THEN lower(marketplace) ELSE 'b2w' END AS marketplace,
         report_date,
         CASE WHEN marketplace = 'CARREFOUR' THEN split_part(cod_pedido_comprador_num, '-', 1)
              ELSE cod_pedido_comprador_num END AS key,
         total_filial_fup
  FROM {query:prepare_erp}
  WHERE marketplace IN ('SUBMARINO', 'LOJAS AMERICANAS', 'SHOPTIME', 'B2W_NEW_API', 'CARREFOUR', 'COLOMBO', 'VIAVAREJO', 'ZOOM')
), dated AS (
  SELECT o.*, (SELECT min(s.report_date) FROM settled s WHERE s.marketplace = o.marketplace AND s.key = o.key) AS settled_in
  FROM owned o
), batches AS (
  SELECT m AS marketplace, report_date FROM erp_lines, (VALUES ('b2w'), ('carrefour'), ('colombo'), ('viavarejo'), ('zoom')) t(m)
  UNION SELECT 'b2w', report_date FROM b2w_ledger
  UNION SELECT 'carrefour', report_date FROM carrefour_ledger
  UNION SELECT 'colombo', report_date FROM colombo_ledger
  UNION SELECT 'viavarejo', report_date FROM viavarejo_ledger
  UNION SELECT 'zoom', report_date FROM zoom_ledger
)
SELECT d.marketplace, d.report_date AS erp_report_date, b.report_date AS as_of_report_date,
       count(*) AS orders, CAST(sum(total_filial_fup) AS DECIMAL(18,2)) AS invoiced,
       count(*) FILTER (settled_in IS NULL OR settled_in > b.report_date) AS open_orders,
       CAST(coalesce(sum(total_filial_fup) FILTER (settled_in IS NULL OR settled_in > b.report_date), 0) AS DECIMAL(18,2)) AS open_total
FROM dated d JOIN batches b ON b.marketplace = d.marketplace AND b.report_date >= d.report_date
GROUP BY ALL
