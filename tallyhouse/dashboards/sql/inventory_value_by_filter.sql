WITH choices (move_id, dimension, member) AS (
    SELECT id_move, 'location', id_lokasi_tujuan::VARCHAR FROM silver_stock_move
    UNION
    SELECT as_integer(move_id), 'lot', as_text(lot_name) FROM stock_move_line
),
memberships (dimension, member, value) AS (
    SELECT 'product', product_id::VARCHAR, value FROM stockable_layers
    UNION ALL
    SELECT dimension, member, value FROM stockable_layers JOIN choices USING (move_id)
)
SELECT dimension, member, count(*) AS layers, round(sum(value), 2) AS total_value
FROM memberships
WHERE member IS NOT NULL
GROUP BY ALL
