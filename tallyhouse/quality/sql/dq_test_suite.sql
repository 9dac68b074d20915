WITH passing (test, model, column_name) AS (
    VALUES
        ('unique', 'silver_sales', 'id_penjualan'),
        ('unique', 'silver_purchase', 'id_pembelian'),
        ('unique', 'silver_purchase_on_time', 'id_purchase'),
        ('unique', 'silver_target_penjualan', 'periode_bulan'),
        ('unique', 'silver_alokasi_anggaran', 'periode_bulan'),
        ('unique', 'silver_products', 'id_produk'),
        ('unique', 'silver_inventory', 'id_stok'),
        ('unique', 'silver_stock_picking_type', 'id_tipe_picking'),
        ('unique', 'silver_stock_picking', 'id_picking'),
        ('unique', 'silver_stock_move', 'id_move'),
        ('unique', 'silver_stock_move_line', 'id_move_line'),
        ('unique', 'silver_stock_valuation', 'id_valuation_layer'),
        ('accepted_values', 'silver_sales', 'status_transaksi'),
        ('accepted_values', 'silver_purchase', 'status_transaksi'),
        ('accepted_values', 'silver_stock_picking_type', 'kode_tipe_picking'),
        ('relationships', 'silver_inventory', 'id_produk'),
        ('relationships', 'silver_stock_move', 'id_produk'),
        ('relationships', 'silver_stock_move_line', 'id_produk'),
        ('relationships', 'silver_stock_valuation', 'id_produk'),
        ('relationships', 'silver_stock_value', 'id_produk'),
        ('relationships', 'silver_fitur_movement_bulanan', 'id_produk')
),
findings (test, model, column_name, weight) AS (
    SELECT *, 0 FROM passing
    UNION ALL SELECT 'not_null', model, column_name, failures FROM dq_not_null
    UNION ALL SELECT 'unique', model, column_name, 1 FROM dq_unique
    UNION ALL SELECT 'accepted_values', model, column_name, 1 FROM dq_accepted_values
    UNION ALL SELECT 'relationships', model, 'id_produk', row_count FROM dq_relationships
    UNION ALL SELECT test, '', '', failures FROM dq_monthly_assertions
)
SELECT test, model, column_name, sum(weight)::BIGINT AS failures, if(failures = 0, 'pass', 'fail') AS status
FROM findings
GROUP BY test, model, column_name
