WITH cells (model, column_name, value) AS (
    SELECT 'silver_sales', 'id_penjualan', id_penjualan::VARCHAR FROM silver_sales
    UNION ALL SELECT 'silver_purchase', 'id_pembelian', id_pembelian::VARCHAR FROM silver_purchase
    UNION ALL SELECT 'silver_purchase_on_time', 'id_purchase', id_purchase::VARCHAR FROM silver_purchase_on_time
    UNION ALL SELECT 'silver_target_penjualan', 'periode_bulan', periode_bulan::VARCHAR FROM silver_target_penjualan
    UNION ALL SELECT 'silver_alokasi_anggaran', 'periode_bulan', periode_bulan::VARCHAR FROM silver_alokasi_anggaran
    UNION ALL SELECT 'silver_products', 'id_produk', id_produk::VARCHAR FROM silver_products
    UNION ALL SELECT 'silver_inventory', 'id_stok', id_stok::VARCHAR FROM silver_inventory
    UNION ALL
    SELECT 'silver_stock_picking_type', 'id_tipe_picking', id_tipe_picking::VARCHAR FROM silver_stock_picking_type
    UNION ALL SELECT 'silver_stock_picking', 'id_picking', id_picking::VARCHAR FROM silver_stock_picking
    UNION ALL SELECT 'silver_stock_move', 'id_move', id_move::VARCHAR FROM silver_stock_move
    UNION ALL SELECT 'silver_stock_move_line', 'id_move_line', id_move_line::VARCHAR FROM silver_stock_move_line
    UNION ALL
    SELECT 'silver_stock_valuation', 'id_valuation_layer', id_valuation_layer::VARCHAR FROM silver_stock_valuation
)
SELECT model, column_name, value, count(*) AS row_count
FROM cells
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
