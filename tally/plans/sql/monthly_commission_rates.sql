WITH zoom_lines AS (
  SELECT report_date,
    CASE WHEN regexp_full_match(replace(replace(valor_ciclo, '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(replace(valor_ciclo, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS c,
    CASE WHEN regexp_full_match(replace(replace(valor_comissao, '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(replace(valor_comissao, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS k,
    CASE WHEN regexp_full_match(replace(replace(valor_repasse, '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(replace(valor_repasse, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS r,
    valor_ciclo, valor_comissao, valor_repasse, numero_pedido
  FROM zoom_ledger WHERE numero_pedido IS NOT NULL
), parts AS (
  SELECT 'b2w' AS marketplace, report_date, comissao AS commission, venda_marketplace AS sales FROM {query:pivot_b2w}
  UNION ALL SELECT 'carrefour', report_date, taxas_de_comissao, valor_do_pedido FROM {query:_carrefour_rated}
  UNION ALL SELECT 'colombo', report_date, comissao, venda_marketplace FROM {query:_colombo_rated}
  UNION ALL SELECT 'viavarejo', report_date, valor_comissao_aplicado, valor_transacao FROM {query:net_settlement}
  UNION ALL SELECT 'zoom', report_date, k, c FROM zoom_lines
    WHERE regexp_full_match(numero_pedido, '[0-9]+(\.0+)?')
      AND NOT (valor_ciclo IS NOT NULL AND c IS NULL) AND NOT (valor_comissao IS NOT NULL AND k IS NULL)
      AND NOT (valor_repasse IS NOT NULL AND r IS NULL)
), sums AS (
  SELECT marketplace, substr(report_date, 1, 7) AS month,
    CAST(coalesce(sum(commission), 0) AS DECIMAL(18,2)) AS commission,
    CAST(coalesce(sum(sales), 0) AS DECIMAL(18,2)) AS sales
  FROM parts GROUP BY marketplace, substr(report_date, 1, 7)
)
SELECT *, CAST(round_even(abs(CAST(commission * 100 AS HUGEINT)) / nullif(abs(CAST(sales * 100 AS HUGEINT)), 0), 4) AS DECIMAL(24,4)) AS rate
FROM sums
