WITH {erp_orders}
SELECT * FROM erp_orders
