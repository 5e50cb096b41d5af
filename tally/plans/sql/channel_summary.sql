SELECT marketplace, CASE WHEN has_erp THEN channel ELSE upper(marketplace) END AS channel,
  CAST(coalesce(sum(erp_amount), 0) AS DECIMAL(18,2)) AS erp_total,
  CAST(coalesce(sum(settlement_amount), 0) AS DECIMAL(18,2)) AS settlement_total,
  CAST(count(*) FILTER (WHERE total_igual) AS BIGINT) AS equal,
  CAST(count(*) FILTER (WHERE NOT total_igual) AS BIGINT) AS different,
  CAST(count(*) FILTER (WHERE NOT has_erp) AS BIGINT) AS missing_erp,
  CAST(count(*) FILTER (WHERE NOT has_settlement) AS BIGINT) AS missing_settlement
FROM {query:_all_reconciled} GROUP BY ALL
