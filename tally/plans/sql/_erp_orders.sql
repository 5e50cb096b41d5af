-- ERP order table: BR money and day/month/year parsing, rejects, rollup per invoice.
erp_text AS (
  SELECT report_date, coalesce(cod_pedido_comprador, '') AS code, nota_fiscal,
         dt_abertura AS dt_text, total_com_ipi AS goods_text, frete AS freight_text,
         replace(replace(total_com_ipi, '.', ''), ',', '.') AS goods_plain,
         replace(replace(frete, '.', ''), ',', '.') AS freight_plain
  FROM erp_lines
  WHERE nota_fiscal IS NOT NULL AND dt_abertura IS NOT NULL
), erp_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(goods_plain, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(goods_plain AS DECIMAL(18,2)) END AS goods,
    CASE WHEN regexp_full_match(freight_plain, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(freight_plain AS DECIMAL(18,2)) END AS freight,
    CASE WHEN regexp_full_match(dt_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(dt_text, '%d/%m/%Y') AS DATE) END AS opened
  FROM erp_text
), erp_grouped AS (
  SELECT report_date, code, nota_fiscal, opened,
         CAST(coalesce(sum(goods), 0) AS DECIMAL(18,2)) AS total_com_ipi,
         CAST(coalesce(sum(freight), 0) AS DECIMAL(18,2)) AS frete
  FROM erp_parsed
  WHERE NOT (goods_text IS NOT NULL AND goods IS NULL)
    AND NOT (freight_text IS NOT NULL AND freight IS NULL)
    AND opened IS NOT NULL
  GROUP BY report_date, code, nota_fiscal, opened
), erp_orders AS (
  SELECT report_date, code AS cod_pedido_comprador,
    CASE WHEN contains(code, 'CARREFOUR')
         THEN (CASE WHEN strpos(code, '-') > 0 THEN substr(code, strpos(code, '-') + 1) ELSE '' END)
         ELSE regexp_extract(code, '[^-]*$') END AS cod_pedido_comprador_num,
    upper(regexp_replace(split_part(code, '-', 1), '^\s+|\s+$', '', 'g')) AS marketplace,
    nota_fiscal, opened AS dt_abertura, total_com_ipi, frete,
    CAST(total_com_ipi + frete AS DECIMAL(18,2)) AS total_filial_fup
  FROM erp_grouped
)
