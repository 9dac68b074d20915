SELECT as_integer(trim(product_id, ' ')) AS id_produk, count(*) AS line_count
FROM stock_move_line
WHERE id <> '' AND lower(trim(state, ' ')) = 'done' AND id_produk IS NOT NULL
GROUP BY ALL
