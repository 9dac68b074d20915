SELECT
    as_integer(id) AS id_picking,
    as_integer(picking_type_id) AS id_picking_type,
    as_integer(partner_id) AS id_partner,
    as_integer(company_id) AS id_company,
    as_integer(location_id) AS id_lokasi_asal,
    as_integer(location_dest_id) AS id_lokasi_tujuan,
    as_text(name) AS nomor_picking,
    as_text(origin) AS origin_ref,
    as_text(state) AS status_picking,
    as_text(move_type) AS move_type,
    as_time(scheduled_date) AS scheduled_at,
    as_time(date_deadline) AS deadline_at,
    as_time(date_done) AS done_at,
    as_time(date) AS picking_date,
    has_deadline_issue AS has_deadline_issue_raw,
    is_locked AS is_locked_raw,
    printed AS printed_raw,
    as_text(note) AS note,
    as_integer(sale_id) AS id_sale,
    as_time(create_date) AS created_at,
    as_time(write_date) AS updated_at
FROM stock_picking
WHERE id <> ''
