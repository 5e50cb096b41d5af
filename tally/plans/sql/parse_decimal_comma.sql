SELECT raw,
  CASE WHEN regexp_full_match(replace(raw, ',', '.'), '-?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(replace(raw, ',', '.') AS DECIMAL(18,2)) END AS amount,
  amount IS NOT NULL AS parse_ok
FROM (
  SELECT valor_transacao AS raw FROM viavarejo_ledger UNION SELECT valor_comissao_aplicado FROM viavarejo_ledger
  UNION SELECT valor_comissao_original FROM viavarejo_ledger UNION SELECT valor_repasse FROM viavarejo_ledger
) WHERE raw IS NOT NULL
