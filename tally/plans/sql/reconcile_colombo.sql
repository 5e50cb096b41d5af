WITH {erp_orders},
rated AS (SELECT * FROM {query:_colombo_rated}), erp AS (
  SELECT * FROM erp_orders WHERE marketplace = 'COLOMBO'
), joined AS (
  SELECT coalesce(e.report_date, p.report_date) AS report_date,
    e.cod_pedido_comprador, e.cod_pedido_comprador_num, e.marketplace, e.nota_fiscal,
    e.dt_abertura, e.total_com_ipi, e.frete, e.total_filial_fup,
    p.numero_pedido, p.numero_entrega, p.data_pedido, p.parcelas_total, p.venda_marketplace,
    p.comissao, p.total, p.percentual_comissao,
    e.report_date IS NOT NULL AS has_erp, p.report_date IS NOT NULL AS has_settlement,
    coalesce(e.total_filial_fup = p.total, false) AS total_igual
  FROM erp e FULL OUTER JOIN rated p
    ON e.report_date = p.report_date AND e.cod_pedido_comprador_num = p.numero_entrega
)
SELECT * EXCLUDE (has_erp, has_settlement),
  CASE WHEN total_igual THEN 'matched' WHEN NOT has_settlement THEN 'erp_only'
       WHEN NOT has_erp THEN 'settlement_only' ELSE 'mismatch' END AS status
FROM joined
