SELECT
    as_integer(id) AS id_move,
    as_integer(picking_id) AS id_picking,
    as_integer(product_id) AS id_produk,
    as_integer(company_id) AS id_company,
    as_integer(partner_id) AS id_partner,
    as_integer(location_id) AS id_lokasi_asal,
    as_integer(location_dest_id) AS id_lokasi_tujuan,
    as_integer(picking_type_id) AS id_picking_type,
    as_text(name) AS deskripsi_move,
    as_text(reference) AS reference,
    as_text(origin) AS origin_ref,
    as_text(state) AS status_move,
    as_number(product_qty) AS product_qty,
    as_number(product_uom_qty) AS product_uom_qty,
    as_number(quantity) AS quantity,
    as_time(date) AS move_date,
    as_time(date_deadline) AS deadline_at,
    as_number(price_unit) AS price_unit,
    as_integer(sale_line_id) AS id_sale_line,
    as_integer(purchase_line_id) AS id_purchase_line,
    as_time(create_date) AS created_at,
    as_time(write_date) AS updated_at
FROM stock_move
WHERE id <> ''
