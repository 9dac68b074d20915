WITH stock AS (
    SELECT product_id AS id_produk, sum(quantity) AS on_hand FROM internal_stock GROUP BY ALL
),
sales AS (
    SELECT
        id_produk,
        sum(quantity * weight) FILTER (moved_on >= DATE '2025-10-01') AS sold,
        max(moved_on) AS last_sale
    FROM outgoing_movement_lines
    WHERE moved_on < DATE '2026-01-01'
    GROUP BY ALL
)
SELECT
    id_produk,
    on_hand,
    coalesce(sold, 0) AS recent_qty,
    (DATE '2026-01-01' - last_sale)::INT AS days_since_sale,
    CASE WHEN sold > 0 THEN on_hand / (sold / 3) END AS months_of_cover,
    days_since_sale IS NULL OR days_since_sale >= 30 AS idle
FROM stock
LEFT JOIN sales USING (id_produk)
WHERE id_produk IS NOT NULL AND on_hand > 0
