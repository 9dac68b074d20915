WITH uses (model, id_produk) AS (
    SELECT 'silver_inventory', id_produk FROM silver_inventory
    UNION ALL SELECT 'silver_stock_move', id_produk FROM silver_stock_move
    UNION ALL SELECT 'silver_stock_move_line', id_produk FROM silver_stock_move_line
    UNION ALL SELECT 'silver_stock_valuation', id_produk FROM silver_stock_valuation
    UNION ALL SELECT 'silver_stock_value', id_produk FROM silver_stock_value
    UNION ALL SELECT 'silver_fitur_movement_bulanan', id_produk FROM silver_fitur_movement_bulanan
)
SELECT model, id_produk, count(*) AS row_count
FROM uses
ANTI JOIN silver_products USING (id_produk)
WHERE id_produk IS NOT NULL
GROUP BY ALL
