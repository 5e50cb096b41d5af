SELECT report_date, split_part(numero_pedido, '-', 1) AS cod_pedido,
  CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE tipo NOT IN ('Valor do pedido', 'Valor do envio do pedido', 'Taxas de comissão')), 0) AS DECIMAL(18,2)) AS other_entries
FROM (
  SELECT DISTINCT report_date, numero_pedido, tipo, amount FROM (
    SELECT report_date, numero_pedido, tipo, quantidade_paga,
      CASE WHEN regexp_full_match(regexp_replace(quantidade_paga, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(regexp_replace(quantidade_paga, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS amount
    FROM carrefour_ledger WHERE numero_pedido IS NOT NULL
  ) WHERE tipo IS NOT NULL AND NOT (quantidade_paga IS NOT NULL AND amount IS NULL)
) GROUP BY report_date, split_part(numero_pedido, '-', 1)
