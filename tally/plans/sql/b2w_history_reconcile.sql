WITH {erp_orders},
erp AS (
  SELECT cod_pedido_comprador, any_value(cod_pedido_comprador_num) AS cod_pedido_comprador_num,
    any_value(marketplace) AS marketplace, nota_fiscal, dt_abertura,
    CAST(sum(total_com_ipi) AS DECIMAL(18,2)) AS total_com_ipi, CAST(sum(frete) AS DECIMAL(18,2)) AS frete,
    CAST(sum(total_com_ipi) + sum(frete) AS DECIMAL(18,2)) AS total_filial_fup
  FROM erp_orders
  WHERE marketplace IN ('B2W_NEW_API', 'LOJAS AMERICANAS', 'SHOPTIME', 'SUBMARINO')
  GROUP BY cod_pedido_comprador, nota_fiscal, dt_abertura
), settled AS (
  SELECT nome_fantasia, dp AS data_pedido, ref_pedido, ent AS entrega,
    CAST(coalesce(sum(v) FILTER (WHERE lancamento = 'Venda Marketplace'), 0) AS DECIMAL(18,2)) AS venda_marketplace,
    CAST(coalesce(sum(v) FILTER (WHERE lancamento = 'Frete B2W Entrega'), 0) AS DECIMAL(18,2)) AS frete_b2w_entrega,
    CAST(coalesce(sum(v) FILTER (WHERE lancamento = 'Comissão'), 0) AS DECIMAL(18,2)) AS comissao
  FROM {query:_b2w_kept} GROUP BY nome_fantasia, dp, ref_pedido, ent
), joined AS (
  SELECT e.*, p.*, e.cod_pedido_comprador IS NOT NULL AS has_erp, p.entrega IS NOT NULL AS has_settlement,
    coalesce(e.total_filial_fup = p.venda_marketplace, false) AS total_igual
  FROM erp e FULL OUTER JOIN settled p ON e.cod_pedido_comprador_num = p.entrega
)
SELECT * EXCLUDE (has_erp, has_settlement),
  CASE WHEN total_igual THEN 'matched' WHEN NOT has_settlement THEN 'erp_only'
       WHEN NOT has_erp THEN 'settlement_only' ELSE 'mismatch' END AS status
FROM joined
