WITH {erp_orders}
SELECT report_date, marketplace, CAST(sum(total_com_ipi) AS DECIMAL(18,2)) AS total_com_ipi,
       CAST(sum(frete) AS DECIMAL(18,2)) AS frete, CAST(count(*) AS BIGINT) AS orders
FROM erp_orders GROUP BY report_date, marketplace
