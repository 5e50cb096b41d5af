SELECT code, upper(regexp_replace(split_part(code, '-', 1), '^\s+|\s+$', '', 'g')) AS marketplace
FROM (SELECT DISTINCT coalesce(cod_pedido_comprador, '') AS code FROM erp_lines)
