WITH lines AS (
  SELECT report_date, numero_pedido, tipo, quantidade_paga,
    CASE WHEN regexp_full_match(regexp_replace(quantidade_paga, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_replace(quantidade_paga, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS amount
  FROM carrefour_ledger
  WHERE numero_pedido IS NOT NULL
), deduped AS (
  SELECT DISTINCT report_date, numero_pedido, tipo, amount FROM lines
  WHERE tipo IS NOT NULL AND NOT (quantidade_paga IS NOT NULL AND amount IS NULL)
), settled AS (
  SELECT report_date, split_part(numero_pedido, '-', 1) AS cod_pedido,
    CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE tipo = 'Valor do pedido'), 0) AS DECIMAL(18,2)) AS valor_do_pedido,
    CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE tipo = 'Valor do envio do pedido'), 0) AS DECIMAL(18,2)) AS valor_do_envio_do_pedido,
    CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE tipo = 'Taxas de comissão'), 0) AS DECIMAL(18,2)) AS taxas_de_comissao
  FROM deduped GROUP BY report_date, split_part(numero_pedido, '-', 1)
), rated AS (
  -- ratios on integer cents, rounded half-even
  SELECT *,
    CAST(round_even(abs(CAST(taxas_de_comissao * 100 AS HUGEINT)) / nullif(abs(CAST(valor_do_pedido * 100 AS HUGEINT)), 0), 4) AS DECIMAL(24,4)) AS percentual_comissao_sem_frete,
    CAST(round_even(abs(CAST(taxas_de_comissao * 100 AS HUGEINT)) / nullif(abs(CAST((valor_do_pedido + valor_do_envio_do_pedido) * 100 AS HUGEINT)), 0), 4) AS DECIMAL(24,4)) AS percentual_comissao_com_frete
  FROM settled
)
SELECT * FROM rated
