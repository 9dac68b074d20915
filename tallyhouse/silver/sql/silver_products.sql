SELECT
    as_integer(variant.id) AS id_produk,
    as_integer(product_tmpl_id) AS id_template_produk,
    as_text(default_code) AS kode_produk,
    as_text(barcode) AS barcode,
    as_text(name) AS nama_produk,
    as_text(detailed_type) AS tipe_detail_produk,
    as_text(type) AS tipe_produk,
    as_integer(categ_id) AS id_kategori,
    as_integer(uom_id) AS id_uom,
    as_number(list_price) AS harga_jual,
    sale_ok AS boleh_dijual_raw,
    purchase_ok AS boleh_dibeli_raw,
    active AS aktif_raw,
    as_time(variant.create_date) AS dibuat_pada_produk,
    as_time(variant.write_date) AS diubah_pada_produk,
    as_time(template.create_date) AS dibuat_pada_template,
    as_time(template.write_date) AS diubah_pada_template
FROM product_product AS variant
LEFT JOIN product_template AS template ON as_integer(template.id) = as_integer(product_tmpl_id)
WHERE variant.id <> ''
