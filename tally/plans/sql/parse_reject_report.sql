WITH fields AS (
  SELECT 'erp' AS source, report_date, source_file, line_no, 'total_com_ipi' AS column_name, total_com_ipi AS raw_value, 'br' AS kind FROM erp_lines
  UNION ALL SELECT 'erp', report_date, source_file, line_no, 'frete', frete, 'br' FROM erp_lines
  UNION ALL SELECT 'erp', report_date, source_file, line_no, 'dt_abertura', dt_abertura, 'date' FROM erp_lines
  UNION ALL SELECT 'b2w', report_date, source_file, line_no, 'valor', valor, 'br' FROM b2w_ledger
  UNION ALL SELECT 'b2w', report_date, source_file, line_no, 'data_pedido', data_pedido, 'date' FROM b2w_ledger
  UNION ALL SELECT 'b2w', report_date, source_file, line_no, 'entrega', entrega, 'id' FROM b2w_ledger
  UNION ALL SELECT 'carrefour', report_date, source_file, line_no, 'quantidade_paga', quantidade_paga, 'dot' FROM carrefour_ledger
  UNION ALL SELECT 'colombo', report_date, source_file, line_no, 'valor', valor, 'dot' FROM colombo_ledger
  UNION ALL SELECT 'colombo', report_date, source_file, line_no, 'parcelas_total', parcelas_total, 'int' FROM colombo_ledger
  UNION ALL SELECT 'viavarejo', report_date, source_file, line_no, 'valor_transacao', valor_transacao, 'comma' FROM viavarejo_ledger
  UNION ALL SELECT 'viavarejo', report_date, source_file, line_no, 'valor_comissao_aplicado', valor_comissao_aplicado, 'comma' FROM viavarejo_ledger
  UNION ALL SELECT 'viavarejo', report_date, source_file, line_no, 'valor_comissao_original', valor_comissao_original, 'comma' FROM viavarejo_ledger
  UNION ALL SELECT 'viavarejo', report_date, source_file, line_no, 'valor_repasse', valor_repasse, 'comma' FROM viavarejo_ledger
  UNION ALL SELECT 'zoom', report_date, source_file, line_no, 'numero_pedido', numero_pedido, 'id' FROM zoom_ledger
  UNION ALL SELECT 'zoom', report_date, source_file, line_no, 'valor_ciclo', valor_ciclo, 'br' FROM zoom_ledger
  UNION ALL SELECT 'zoom', report_date, source_file, line_no, 'valor_comissao', valor_comissao, 'br' FROM zoom_ledger
  UNION ALL SELECT 'zoom', report_date, source_file, line_no, 'valor_repasse', valor_repasse, 'br' FROM zoom_ledger
)
SELECT source, report_date, source_file, line_no, column_name, raw_value
FROM fields
WHERE raw_value IS NOT NULL AND NOT CASE kind
  WHEN 'br' THEN coalesce(regexp_full_match(replace(replace(raw_value, '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
                          AND TRY_CAST(replace(replace(raw_value, '.', ''), ',', '.') AS DECIMAL(18,2)) IS NOT NULL, false)
  WHEN 'comma' THEN coalesce(regexp_full_match(replace(raw_value, ',', '.'), '-?[0-9]+(\.[0-9]+)?')
                             AND TRY_CAST(replace(raw_value, ',', '.') AS DECIMAL(18,2)) IS NOT NULL, false)
  WHEN 'dot' THEN coalesce(regexp_full_match(regexp_replace(raw_value, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
                           AND TRY_CAST(regexp_replace(raw_value, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) IS NOT NULL, false)
  WHEN 'int' THEN coalesce(regexp_full_match(raw_value, '-?[0-9]+') AND TRY_CAST(raw_value AS INTEGER) IS NOT NULL, false)
  WHEN 'date' THEN coalesce(regexp_full_match(raw_value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                            AND try_strptime(raw_value, '%d/%m/%Y') IS NOT NULL, false)
  ELSE regexp_full_match(raw_value, '[0-9]+(\.0+)?') END
