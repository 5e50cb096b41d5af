SELECT raw, split_part(raw, '-', 1) AS cod_pedido
FROM (SELECT DISTINCT numero_pedido AS raw FROM carrefour_ledger WHERE numero_pedido IS NOT NULL)
