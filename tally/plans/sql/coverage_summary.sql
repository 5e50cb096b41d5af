SELECT marketplace, report_date,
  CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE total_igual) AS BIGINT) AS equal,
  CAST(count(*) FILTER (WHERE NOT total_igual) AS BIGINT) AS different,
  CAST(count(*) FILTER (WHERE NOT has_erp) AS BIGINT) AS erp_missing,
  CAST(count(*) FILTER (WHERE has_erp) AS BIGINT) AS erp_present,
  CAST(count(*) FILTER (WHERE NOT has_settlement) AS BIGINT) AS settlement_missing,
  CAST(count(*) FILTER (WHERE has_settlement) AS BIGINT) AS settlement_present,
  CAST(count(*) FILTER (WHERE has_erp AND has_settlement) AS BIGINT) AS both_present
FROM {query:_all_reconciled} GROUP BY marketplace, report_date
