SELECT *
FROM silver_fitur_movement_bulanan
WHERE least(*COLUMNS(* EXCLUDE (id_produk, periode_bulan))) < 0
