SELECT
    as_integer(product_id) AS product_id,
    as_lenient_integer(stock_move_id) AS move_id,
    coalesce(as_number(value), 0) AS value
FROM stock_valuation_layer AS layer
WHERE id <> '' AND as_integer(layer.product_id) IN (SELECT id_produk FROM silver_products WHERE tipe_produk = 'product')
