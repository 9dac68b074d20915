SELECT
    as_integer(id) AS id_stok,
    as_integer(product_id) AS id_produk,
    as_integer(location_id) AS id_lokasi,
    as_number(quantity) AS jumlah_stok
FROM stock_quant
WHERE id <> '' AND jumlah_stok IS NOT NULL
