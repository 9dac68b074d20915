SELECT
    as_integer(id) AS id_valuation_layer,
    as_integer(product_id) AS id_produk,
    as_integer(company_id) AS id_company,
    as_integer(categ_id) AS id_kategori,
    as_integer(stock_move_id) AS id_stock_move,
    as_integer(account_move_id) AS id_account_move,
    as_text(description) AS description,
    as_number(quantity) AS quantity,
    as_number(unit_cost) AS unit_cost,
    as_number(value) AS value,
    as_number(remaining_qty) AS remaining_qty,
    as_number(remaining_value) AS remaining_value,
    as_number(price_diff_value) AS price_diff_value,
    as_time_millis(create_date) AS created_at,
    as_time_millis(write_date) AS updated_at
FROM stock_valuation_layer AS layer
WHERE id <> '' AND product_id <> '' AND as_number(layer.remaining_value) IS NOT NULL
