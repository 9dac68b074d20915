WITH filled AS (
    SELECT 'silver_sales' AS model, count(*) AS rows_checked,
        count(COLUMNS(['id_penjualan', 'tanggal_transaksi', 'total_belanja', 'status_transaksi']))
    FROM silver_sales
    UNION ALL BY NAME
    SELECT 'silver_purchase' AS model, count(*) AS rows_checked,
        count(COLUMNS(['id_pembelian', 'tanggal_transaksi', 'total_belanja', 'status_transaksi']))
    FROM silver_purchase
    UNION ALL BY NAME
    SELECT 'silver_purchase_on_time' AS model, count(*) AS rows_checked,
        count(COLUMNS(['id_purchase', 'po_date_order', 'po_date_planned']))
    FROM silver_purchase_on_time
    UNION ALL BY NAME
    SELECT 'silver_target_penjualan' AS model, count(*) AS rows_checked, count(COLUMNS(*))
    FROM silver_target_penjualan
    UNION ALL BY NAME
    SELECT 'silver_alokasi_anggaran' AS model, count(*) AS rows_checked, count(COLUMNS(*))
    FROM silver_alokasi_anggaran
    UNION ALL BY NAME
    SELECT 'silver_products' AS model, count(*) AS rows_checked, count(COLUMNS(['id_produk']))
    FROM silver_products
    UNION ALL BY NAME
    SELECT 'silver_inventory' AS model, count(*) AS rows_checked,
        count(COLUMNS(['id_stok', 'id_produk', 'jumlah_stok']))
    FROM silver_inventory
    UNION ALL BY NAME
    SELECT 'silver_stock_picking_type' AS model, count(*) AS rows_checked, count(COLUMNS(['id_tipe_picking']))
    FROM silver_stock_picking_type
    UNION ALL BY NAME
    SELECT 'silver_stock_picking' AS model, count(*) AS rows_checked, count(COLUMNS(['id_picking']))
    FROM silver_stock_picking
    UNION ALL BY NAME
    SELECT 'silver_stock_move' AS model, count(*) AS rows_checked, count(COLUMNS(['id_move']))
    FROM silver_stock_move
    UNION ALL BY NAME
    SELECT 'silver_stock_move_line' AS model, count(*) AS rows_checked, count(COLUMNS(['id_move_line']))
    FROM silver_stock_move_line
    UNION ALL BY NAME
    SELECT 'silver_stock_valuation' AS model, count(*) AS rows_checked,
        count(COLUMNS(['id_valuation_layer', 'id_produk', 'created_at', 'remaining_value']))
    FROM silver_stock_valuation
    UNION ALL BY NAME
    SELECT 'silver_stock_value' AS model, count(*) AS rows_checked, count(COLUMNS(*))
    FROM silver_stock_value
    UNION ALL BY NAME
    SELECT 'silver_fitur_movement_bulanan' AS model, count(*) AS rows_checked,
        count(COLUMNS(* EXCLUDE (rata2_qty_per_transaksi, max_qty_per_transaksi)))
    FROM silver_fitur_movement_bulanan
)
SELECT model, column_name, rows_checked, rows_checked - cells AS failures
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (model, rows_checked)) INTO NAME column_name VALUE cells)
