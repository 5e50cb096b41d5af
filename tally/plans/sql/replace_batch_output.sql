SELECT report_date, CAST(coalesce(year(dt_abertura), 0) AS INTEGER) AS year,
  CASE WHEN dt_abertura IS NULL THEN 'ERRO' ELSE ['JANEIRO', 'FEVEREIRO', 'MARÇO', 'ABRIL', 'MAIO', 'JUNHO',
    'JULHO', 'AGOSTO', 'SETEMBRO', 'OUTUBRO', 'NOVEMBRO', 'DEZEMBRO'][month(dt_abertura)] END AS month_name,
  CASE WHEN total_igual THEN 'IGUAL' ELSE 'DIFERENTE' END AS verdict,
  CAST(count(*) AS BIGINT) AS rows
FROM {query:reconcile_b2w} GROUP BY ALL
