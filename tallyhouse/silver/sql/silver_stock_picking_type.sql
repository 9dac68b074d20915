SELECT
    as_integer(id) AS id_tipe_picking,
    as_text(name) AS nama_tipe_picking,
    as_text(code) AS kode_tipe_picking,
    as_integer(warehouse_id) AS id_warehouse,
    as_integer(company_id) AS id_company,
    as_text(active) AS aktif_raw,
    as_time(create_date) AS dibuat_pada,
    as_time(write_date) AS diubah_pada
FROM stock_picking_type
WHERE id <> ''
