SELECT 'erp' AS source, report_date, source_file, line_no,
  CASE WHEN nota_fiscal IS NULL THEN 'nota_fiscal' ELSE 'dt_abertura' END AS reason
FROM erp_lines WHERE nota_fiscal IS NULL OR dt_abertura IS NULL
UNION ALL
SELECT 'b2w', report_date, source_file, line_no,
  CASE WHEN nome_fantasia IS NULL THEN 'nome_fantasia' ELSE 'data_pedido' END
FROM b2w_ledger WHERE nome_fantasia IS NULL OR data_pedido IS NULL
UNION ALL
SELECT 'carrefour', report_date, source_file, line_no, 'numero_pedido'
FROM carrefour_ledger WHERE numero_pedido IS NULL
UNION ALL
SELECT 'colombo', report_date, source_file, line_no,
  CASE WHEN numero_entrega IS NULL THEN 'numero_entrega'
       WHEN data_pedido IS NULL THEN 'data_pedido' ELSE 'parcelas_total' END
FROM colombo_ledger WHERE numero_entrega IS NULL OR data_pedido IS NULL OR parcelas_total IS NULL
UNION ALL
SELECT 'zoom', report_date, source_file, line_no, 'numero_pedido'
FROM zoom_ledger WHERE numero_pedido IS NULL
