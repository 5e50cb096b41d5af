SELECT raw,
  CASE WHEN regexp_full_match(raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN CAST(try_strptime(raw, '%d/%m/%Y') AS DATE) END AS parsed,
  parsed IS NOT NULL AS parse_ok
FROM (SELECT dt_abertura AS raw FROM erp_lines UNION SELECT data_pedido FROM b2w_ledger)
WHERE raw IS NOT NULL
