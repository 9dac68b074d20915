SELECT
    id_produk,
    min(coalesce(
        nullif(regexp_extract(nama_produk, '^\{.*[''"]en_US[''"]: *(''[^'']*''|"[^"]*").*\}$', 1), '')[2:-2],
        nama_produk
    )) AS product_name,
    min(id_kategori) AS id_kategori
FROM silver_products
WHERE id_produk IS NOT NULL
GROUP BY id_produk
