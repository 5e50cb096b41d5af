SELECT marketplace, report_date, status, CAST(count(*) AS BIGINT) AS rows,
  CAST(coalesce(sum(erp_amount), 0) AS DECIMAL(18,2)) AS erp_total,
  CAST(coalesce(sum(settlement_amount), 0) AS DECIMAL(18,2)) AS settlement_total
FROM {query:_all_reconciled} GROUP BY marketplace, report_date, status
