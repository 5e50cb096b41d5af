WITH settled AS (
  SELECT 'b2w' AS marketplace, report_date, entrega AS key FROM {query:reconcile_b2w} WHERE entrega IS NOT NULL
  UNION SELECT 'carrefour', report_date, cod_pedido FROM {query:reconcile_carrefour} WHERE cod_pedido IS NOT NULL
  UNION SELECT 'colombo', report_date, numero_entrega FROM {query:reconcile_colombo} WHERE numero_entrega IS NOT NULL
  UNION SELECT 'viavarejo', report_date, numero_pedido FROM {query:reconcile_viavarejo} WHERE numero_pedido IS NOT NULL
  UNION SELECT 'zoom', report_date, numero_pedido FROM {query:reconcile_zoom} WHERE numero_pedido IS NOT NULL
), first_settled AS (
  SELECT marketplace, key, min(report_date) AS settled_on FROM settled GROUP BY ALL
), owned AS (
  SELECT CASE WHEN marketplace IN ('CARREFOUR', 'COLOMBO', 'VIAVAREJO', 'ZOOM') THEN lower(marketplace) ELSE 'b2w' END AS marketplace,
         CASE WHEN marketplace = 'CARREFOUR' THEN split_part(cod_pedido_comprador_num, '-', 1)
              ELSE cod_pedido_comprador_num END AS key,
         min(dt_abertura) AS start
  FROM {query:prepare_erp}
  WHERE marketplace IN ('SUBMARINO', 'LOJAS AMERICANAS', 'SHOPTIME', 'B2W_NEW_API', 'CARREFOUR', 'COLOMBO', 'VIAVAREJO', 'ZOOM')
  GROUP BY 1, 2
), watched AS (
  SELECT marketplace, greatest(until, (SELECT max(report_date) FROM erp_lines)) AS until FROM (
    SELECT 'b2w' AS marketplace, max(report_date) AS until FROM b2w_ledger
    UNION ALL SELECT 'carrefour', max(report_date) FROM carrefour_ledger
    UNION ALL SELECT 'colombo', max(report_date) FROM colombo_ledger
    UNION ALL SELECT 'viavarejo', max(report_date) FROM viavarejo_ledger
    UNION ALL SELECT 'zoom', max(report_date) FROM zoom_ledger)
), times AS (
  SELECT marketplace, settled_on IS NOT NULL AS is_settled,
         greatest(0, datediff('day', start, CAST(coalesce(settled_on, until) AS DATE))) AS days
  FROM owned LEFT JOIN first_settled USING (marketplace, key) JOIN watched USING (marketplace)
), steps AS (
  SELECT marketplace, CAST(days AS INTEGER) AS days, count(*) FILTER (is_settled) AS settled,
         (SELECT count(*) FROM times t WHERE t.marketplace = times.marketplace AND t.days >= times.days) AS at_risk
  FROM times GROUP BY marketplace, times.days HAVING count(*) FILTER (is_settled) > 0
)
SELECT *, product(1 - settled / at_risk) OVER (PARTITION BY marketplace ORDER BY days) AS share_open FROM steps
