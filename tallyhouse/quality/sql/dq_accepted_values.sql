WITH cells (model, column_name, value) AS (
    SELECT 'silver_sales', 'status_transaksi', status_transaksi
    FROM silver_sales
    WHERE status_transaksi NOT IN ('draft', 'sent', 'sale', 'done', 'cancel')
    UNION ALL
    SELECT 'silver_purchase', 'status_transaksi', status_transaksi
    FROM silver_purchase
    WHERE status_transaksi NOT IN ('draft', 'purchase', 'done', 'cancel')
    UNION ALL
    SELECT 'silver_stock_picking_type', 'kode_tipe_picking', kode_tipe_picking
    FROM silver_stock_picking_type
    WHERE kode_tipe_picking NOT IN ('incoming', 'outgoing', 'internal')
)
SELECT model, column_name, value, count(*) AS row_count
FROM cells
GROUP BY ALL
