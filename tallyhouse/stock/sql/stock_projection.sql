WITH latest AS (
    SELECT * FROM stock_move
    WHERE as_integer(id) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY as_integer(id)
        ORDER BY as_time(write_date) DESC NULLS LAST, state DESC NULLS LAST, date DESC NULLS LAST,
            product_id DESC NULLS LAST, picking_type_id DESC NULLS LAST, product_qty DESC NULLS LAST
    ) = 1
),
kinds AS (SELECT DISTINCT as_integer(id) AS type_id, lower(trim(code, ' ')) AS direction FROM stock_picking_type),
planned AS (
    SELECT as_integer(product_id) AS id_produk, as_time(date)::DATE AS planned_on, as_number(product_qty) AS amount, direction
    FROM latest
    JOIN kinds ON type_id = as_lenient_integer(picking_type_id)
    WHERE lower(trim(state, ' ')) IN ('assigned', 'waiting', 'confirmed') AND direction IN ('incoming', 'outgoing')
),
due AS (
    SELECT
        id_produk,
        greatest(planned_on, DATE '2026-01-01') AS due_date,
        (SELECT coalesce(sum(quantity), 0) FROM internal_stock WHERE product_id = id_produk) AS held,
        coalesce(sum(amount) FILTER (direction = 'incoming'), 0) AS coming,
        coalesce(sum(amount) FILTER (direction = 'outgoing'), 0) AS going
    FROM planned
    WHERE id_produk IS NOT NULL AND planned_on IS NOT NULL AND amount IS NOT NULL
    GROUP BY id_produk, due_date
)
SELECT
    id_produk,
    due_date,
    round(held, 2) AS on_hand,
    round(coming, 2) AS incoming_qty,
    round(going, 2) AS outgoing_qty,
    round(held + sum(coming - going) OVER (PARTITION BY id_produk ORDER BY due_date), 2) AS projected_qty,
    projected_qty < 0 AS is_short
FROM due
