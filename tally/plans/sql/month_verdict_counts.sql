SELECT marketplace, report_date,
  CAST(coalesce(year(dt_abertura), 0) AS INTEGER) AS year,
  CASE WHEN dt_abertura IS NULL THEN 'ERRO' ELSE ['JANEIRO', 'FEVEREIRO', 'MARÇO', 'ABRIL', 'MAIO', 'JUNHO',
    'JULHO', 'AGOSTO', 'SETEMBRO', 'OUTUBRO', 'NOVEMBRO', 'DEZEMBRO'][month(dt_abertura)] END AS month_name,
  CAST(count(*) FILTER (WHERE total_igual) AS BIGINT) AS matched,
  CAST(count(*) AS BIGINT) AS total
FROM {query:_all_reconciled} GROUP BY ALL
