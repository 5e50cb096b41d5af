WITH {erp_orders},
counted AS (
  SELECT *, count(*) OVER (PARTITION BY report_date, cod_pedido_comprador_num) AS key_rows FROM erp_orders
)
SELECT report_date, cod_pedido_comprador, cod_pedido_comprador_num, marketplace, nota_fiscal,
  dt_abertura, total_com_ipi, frete, total_filial_fup, CAST(key_rows AS BIGINT) AS key_rows
FROM counted WHERE key_rows > 1
