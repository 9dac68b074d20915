WITH stock AS (
    SELECT *, (SELECT min(id_kategori) FROM silver_products WHERE id_produk = snapshot.id_produk) AS id_kategori
    FROM silver_stock_value AS snapshot
)
SELECT
    periode_bulan,
    id_kategori,
    count(*) AS products,
    sum(nilai_stok) AS stock_value,
    count(*) FILTER (is_slow_moving_kpi = 1) AS slow_products,
    sum(if(is_slow_moving_kpi = 1, nilai_stok, 0)) AS slow_value,
    slow_value / nullif(stock_value, 0) AS ratio
FROM stock
LEFT JOIN slow_moving_kpi USING (id_produk, periode_bulan)
GROUP BY periode_bulan, id_kategori
