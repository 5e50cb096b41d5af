WITH {erp_orders}
SELECT report_date, cod_pedido_comprador_num, CAST(count(*) AS BIGINT) AS rows
FROM erp_orders GROUP BY report_date, cod_pedido_comprador_num HAVING count(*) > 1
