SELECT DISTINCT ON (periode_bulan, id_produk)
    date_trunc('month', created_at)::DATE AS periode_bulan,
    id_produk,
    greatest(remaining_value, 0) AS nilai_stok
FROM silver_stock_valuation
WHERE id_produk IS NOT NULL AND created_at IS NOT NULL
ORDER BY created_at DESC, id_valuation_layer DESC NULLS LAST, remaining_value DESC
