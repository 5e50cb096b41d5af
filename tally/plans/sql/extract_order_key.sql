SELECT code,
  CASE WHEN contains(code, 'CARREFOUR')
       THEN (CASE WHEN strpos(code, '-') > 0 THEN substr(code, strpos(code, '-') + 1) ELSE '' END)
       ELSE regexp_extract(code, '[^-]*$') END AS order_key
FROM (SELECT DISTINCT coalesce(cod_pedido_comprador, '') AS code FROM erp_lines)
