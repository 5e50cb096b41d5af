SELECT raw,
  CASE WHEN regexp_full_match(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(regexp_replace(raw, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS amount,
  amount IS NOT NULL AS parse_ok
FROM (SELECT quantidade_paga AS raw FROM carrefour_ledger UNION SELECT valor FROM colombo_ledger)
WHERE raw IS NOT NULL
