SELECT * FROM silver_stock_value
