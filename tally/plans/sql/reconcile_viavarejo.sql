WITH {erp_orders},
lines AS (
  SELECT report_date,
    CASE WHEN regexp_full_match(numero_pedido, '[0-9]+(\.0+)?')
         THEN coalesce(nullif(ltrim(regexp_extract(numero_pedido, '^[0-9]+'), '0'), ''), '0')
         ELSE numero_pedido END AS numero_pedido,
    valor_transacao AS t1, valor_comissao_aplicado AS t2, valor_comissao_original AS t3, valor_repasse AS t4,
    CASE WHEN regexp_full_match(replace(valor_transacao, ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(valor_transacao, ',', '.') AS DECIMAL(18,2)) END AS v1,
    CASE WHEN regexp_full_match(replace(valor_comissao_aplicado, ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(valor_comissao_aplicado, ',', '.') AS DECIMAL(18,2)) END AS v2,
    CASE WHEN regexp_full_match(replace(valor_comissao_original, ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(valor_comissao_original, ',', '.') AS DECIMAL(18,2)) END AS v3,
    CASE WHEN regexp_full_match(replace(valor_repasse, ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(valor_repasse, ',', '.') AS DECIMAL(18,2)) END AS v4
  FROM viavarejo_ledger
), net AS (
  SELECT report_date, numero_pedido,
    CAST(coalesce(sum(v1), 0) AS DECIMAL(18,2)) AS valor_transacao,
    CAST(coalesce(sum(v2), 0) AS DECIMAL(18,2)) AS valor_comissao_aplicado,
    CAST(coalesce(sum(v3), 0) AS DECIMAL(18,2)) AS valor_comissao_original,
    CAST(coalesce(sum(v4), 0) AS DECIMAL(18,2)) AS valor_repasse
  FROM lines
  WHERE NOT (t1 IS NOT NULL AND v1 IS NULL) AND NOT (t2 IS NOT NULL AND v2 IS NULL)
    AND NOT (t3 IS NOT NULL AND v3 IS NULL) AND NOT (t4 IS NOT NULL AND v4 IS NULL)
  GROUP BY report_date, numero_pedido
), joined AS (
  SELECT p.report_date,
    e.cod_pedido_comprador, e.cod_pedido_comprador_num, e.marketplace, e.nota_fiscal,
    e.dt_abertura, e.total_com_ipi, e.frete, e.total_filial_fup,
    p.numero_pedido, p.valor_transacao, p.valor_comissao_aplicado, p.valor_comissao_original,
    p.valor_repasse,
    e.report_date IS NOT NULL AS has_erp,
    coalesce(abs(e.total_filial_fup) = abs(p.valor_transacao), false) AS total_igual
  FROM erp_orders e RIGHT OUTER JOIN net p
    ON e.report_date = p.report_date AND e.cod_pedido_comprador_num = p.numero_pedido
)
SELECT * EXCLUDE (has_erp),
  CASE WHEN total_igual THEN 'matched' WHEN NOT has_erp THEN 'settlement_only' ELSE 'mismatch' END AS status
FROM joined
