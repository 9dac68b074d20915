SELECT
    as_integer(id) AS id_move_line,
    as_integer(picking_id) AS id_picking,
    as_integer(move_id) AS id_move,
    as_integer(product_id) AS id_produk,
    as_integer(company_id) AS id_company,
    as_integer(location_id) AS id_lokasi_asal,
    as_integer(location_dest_id) AS id_lokasi_tujuan,
    as_text(state) AS status_move_line,
    as_text(reference) AS reference,
    as_text(description_picking) AS description_picking,
    as_text(lot_name) AS lot_name,
    as_number(quantity) AS quantity,
    as_number(quantity_product_uom) AS quantity_product_uom,
    as_time(date) AS move_line_date,
    as_time(create_date) AS created_at,
    as_time(write_date) AS updated_at
FROM stock_move_line
WHERE id <> ''
