WITH {erp_orders}
SELECT dt_abertura, CAST(coalesce(year(dt_abertura), 0) AS INTEGER) AS year,
  CASE WHEN dt_abertura IS NULL THEN 'ERRO' ELSE ['JANEIRO', 'FEVEREIRO', 'MARÇO', 'ABRIL', 'MAIO', 'JUNHO',
    'JULHO', 'AGOSTO', 'SETEMBRO', 'OUTUBRO', 'NOVEMBRO', 'DEZEMBRO'][month(dt_abertura)] END AS month_name
FROM (SELECT DISTINCT dt_abertura FROM erp_orders UNION SELECT NULL)
