SELECT report_date, numero_pedido, tipo, amount, CAST(count(*) AS BIGINT) AS lines
FROM (
  SELECT report_date, numero_pedido, tipo, quantidade_paga,
    CASE WHEN regexp_full_match(regexp_replace(quantidade_paga, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_replace(quantidade_paga, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS amount
  FROM carrefour_ledger WHERE numero_pedido IS NOT NULL
)
WHERE NOT (quantidade_paga IS NOT NULL AND amount IS NULL)
GROUP BY report_date, numero_pedido, tipo, amount
