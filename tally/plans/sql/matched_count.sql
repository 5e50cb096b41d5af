SELECT marketplace, report_date, CAST(count(*) FILTER (WHERE total_igual) AS BIGINT) AS matched
FROM {query:_all_reconciled} GROUP BY marketplace, report_date
