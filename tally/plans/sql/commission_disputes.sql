WITH lines AS (
  SELECT any_value(numero_pedido) AS raw, any_value(valor_transacao) AS s, any_value(valor_comissao_aplicado) AS c,
         any_value(valor_comissao_original) AS p
  FROM viavarejo_ledger WHERE numero_pedido IS NOT NULL GROUP BY report_date, source_file, line_no
), parsed AS (
  SELECT CASE WHEN regexp_full_match(raw, '[0-9]+(\.0+)?')
              THEN coalesce(nullif(ltrim(regexp_extract(raw, '^[0-9]+'), '0'), ''), '0') ELSE raw END AS numero_pedido,
    CASE WHEN regexp_full_match(replace(s, ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(s, ',', '.') AS DECIMAL(18,2)) END AS sale,
    CASE WHEN regexp_full_match(replace(c, ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(c, ',', '.') AS DECIMAL(18,2)) END AS charged,
    CASE WHEN regexp_full_match(replace(p, ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(p, ',', '.') AS DECIMAL(18,2)) END AS percent
  FROM lines
), orders AS (
  SELECT numero_pedido, count(*) AS lines, CAST(sum(sale) AS DECIMAL(18,2)) AS sales, CAST(sum(charged) AS DECIMAL(18,2)) AS charged,
         CAST(sum(CAST(sale * 100 AS HUGEINT) * CAST(percent * 100 AS HUGEINT)) AS DECIMAL(38,0)) AS millionths,
         count(*) FILTER (sale IS NULL OR charged IS NULL OR percent IS NULL) AS unclear
  FROM parsed GROUP BY numero_pedido
)
SELECT numero_pedido, lines, sales, charged, CAST(millionths * 0.000001 AS DECIMAL(24,6)) AS agreed,
       CAST(charged - CAST(millionths * 0.000001 AS DECIMAL(24,6)) AS DECIMAL(24,6)) AS difference
FROM orders
WHERE unclear = 0 AND abs(charged * 1000000 - millionths) > 5000 * lines
