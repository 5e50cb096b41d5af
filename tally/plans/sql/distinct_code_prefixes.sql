SELECT split_part(coalesce(cod_pedido_comprador, ''), '-', 1) AS prefix, CAST(count(*) AS BIGINT) AS lines
FROM erp_lines GROUP BY 1
