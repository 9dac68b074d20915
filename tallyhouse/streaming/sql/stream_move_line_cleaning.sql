SELECT * FROM silver_stock_move_line
