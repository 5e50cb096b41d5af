SELECT report_date,
  coalesce(string_agg(DISTINCT lancamento, ', ' ORDER BY lancamento), '') AS entry_types,
  CAST(count(DISTINCT lancamento) AS INTEGER) AS types
FROM b2w_ledger GROUP BY report_date
