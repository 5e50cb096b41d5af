SELECT raw,
  CASE WHEN regexp_full_match(replace(replace(raw, '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(replace(replace(raw, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS amount,
  amount IS NOT NULL AS parse_ok
FROM (
  SELECT total_com_ipi AS raw FROM erp_lines UNION SELECT frete FROM erp_lines
  UNION SELECT valor FROM b2w_ledger UNION SELECT valor_ciclo FROM zoom_ledger
  UNION SELECT valor_comissao FROM zoom_ledger UNION SELECT valor_repasse FROM zoom_ledger
) WHERE raw IS NOT NULL
