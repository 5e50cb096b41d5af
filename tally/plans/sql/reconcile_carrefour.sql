WITH {erp_orders},
rated AS (SELECT * FROM {query:_carrefour_rated}), erp AS (
  SELECT * FROM erp_orders WHERE marketplace = 'CARREFOUR'
), joined AS (
  SELECT coalesce(e.report_date, p.report_date) AS report_date,
    e.cod_pedido_comprador, e.cod_pedido_comprador_num, e.marketplace, e.nota_fiscal,
    e.dt_abertura, e.total_com_ipi, e.frete, e.total_filial_fup,
    p.cod_pedido, p.valor_do_pedido, p.valor_do_envio_do_pedido, p.taxas_de_comissao,
    p.percentual_comissao_sem_frete, p.percentual_comissao_com_frete,
    e.report_date IS NOT NULL AS has_erp, p.report_date IS NOT NULL AS has_settlement,
    coalesce(e.total_com_ipi = p.valor_do_pedido AND e.frete = p.valor_do_envio_do_pedido, false) AS total_igual
  FROM erp e FULL OUTER JOIN rated p
    ON e.report_date = p.report_date AND e.cod_pedido_comprador_num = p.cod_pedido
)
SELECT * EXCLUDE (has_erp, has_settlement),
  CASE WHEN total_igual THEN 'matched' WHEN NOT has_settlement THEN 'erp_only'
       WHEN NOT has_erp THEN 'settlement_only' ELSE 'mismatch' END AS status
FROM joined
