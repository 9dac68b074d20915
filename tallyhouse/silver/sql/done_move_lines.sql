SELECT
    as_integer(trim(product_id, ' ')) AS id_produk,
    date_trunc('month', as_time(date))::DATE AS periode_bulan,
    as_integer(trim(move_id, ' ')) AS move_id,
    as_time(date)::DATE AS moved_on,
    as_number(quantity) AS quantity,
    as_time(create_date) AS created_at
FROM stock_move_line
WHERE id <> '' AND lower(trim(state, ' ')) = 'done' AND id_produk IS NOT NULL AND moved_on IS NOT NULL
