WITH carrefour AS (
  SELECT DISTINCT report_date, numero_pedido, tipo, amount FROM (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(quantidade_paga, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_replace(quantidade_paga, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS amount
    FROM carrefour_ledger WHERE numero_pedido IS NOT NULL AND tipo IS NOT NULL)
  WHERE quantidade_paga IS NULL OR amount IS NOT NULL
), colombo AS (
  SELECT CASE WHEN regexp_full_match(numero_entrega, '[0-9]+(\.0+)?')
              THEN coalesce(nullif(ltrim(regexp_extract(numero_entrega, '^[0-9]+'), '0'), ''), '0') ELSE numero_entrega END AS key,
    valor, CASE WHEN regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(regexp_replace(valor, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS v
  FROM colombo_ledger
  WHERE numero_entrega IS NOT NULL AND data_pedido IS NOT NULL AND tipo_lancamento IS NOT NULL
    AND regexp_full_match(parcelas_total, '-?[0-9]+') AND TRY_CAST(parcelas_total AS INTEGER) IS NOT NULL
), zoom AS (
  SELECT coalesce(nullif(ltrim(regexp_extract(numero_pedido, '^[0-9]+'), '0'), ''), '0') AS key,
    [valor_ciclo, valor_comissao, valor_repasse] AS texts,
    list_transform([valor_ciclo, valor_comissao, valor_repasse], lambda t:
      CASE WHEN regexp_full_match(replace(replace(t, '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(replace(replace(t, '.', ''), ',', '.') AS DECIMAL(18,2)) END) AS amounts
  FROM zoom_ledger WHERE regexp_full_match(numero_pedido, '[0-9]+(\.0+)?')
), booked AS (
  SELECT 'b2w' AS marketplace, ent AS order_key, v AS amount FROM {query:_b2w_kept}
  UNION ALL SELECT 'carrefour', split_part(numero_pedido, '-', 1), amount FROM carrefour
  UNION ALL SELECT 'colombo', key, v FROM colombo WHERE valor IS NULL OR v IS NOT NULL
  UNION ALL SELECT 'viavarejo', numero_pedido, v4 FROM {query:_viavarejo_lines}
  UNION ALL SELECT 'zoom', key, amounts[3] FROM zoom
    WHERE (texts[1] IS NULL OR amounts[1] IS NOT NULL) AND (texts[2] IS NULL OR amounts[2] IS NOT NULL)
      AND (texts[3] IS NULL OR amounts[3] IS NOT NULL)
), invoiced AS (
  SELECT CASE WHEN marketplace IN ('CARREFOUR', 'COLOMBO', 'VIAVAREJO', 'ZOOM') THEN lower(marketplace) ELSE 'b2w' END AS marketplace,
         CASE WHEN marketplace = 'CARREFOUR' THEN split_part(cod_pedido_comprador_num, '-', 1)
              ELSE cod_pedido_comprador_num END AS order_key, sum(total_filial_fup) AS invoiced
  FROM {query:prepare_erp}
  WHERE marketplace IN ('SUBMARINO', 'LOJAS AMERICANAS', 'SHOPTIME', 'B2W_NEW_API', 'CARREFOUR', 'COLOMBO', 'VIAVAREJO', 'ZOOM')
  GROUP BY 1, 2
), paid AS (
  SELECT marketplace, order_key, sum(coalesce(amount, 0)) AS proceeds FROM booked GROUP BY ALL
)
SELECT coalesce(i.marketplace, p.marketplace) AS marketplace, coalesce(i.order_key, p.order_key) AS order_key,
  CAST(invoiced AS DECIMAL(18,2)) AS invoiced, CAST(proceeds AS DECIMAL(18,2)) AS proceeds,
  CAST(invoiced - proceeds AS DECIMAL(18,2)) AS retained
FROM invoiced i FULL OUTER JOIN paid p ON i.marketplace = p.marketplace AND i.order_key = p.order_key
