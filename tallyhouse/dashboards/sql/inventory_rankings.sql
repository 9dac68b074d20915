WITH members AS (
    SELECT
        *,
        unnest(['location', 'product', 'lot']) AS dimension,
        unnest([location_id, product_id, lot_id])::VARCHAR AS member
    FROM internal_stock
),
totals AS (
    SELECT
        dimension,
        member,
        round(sum(quantity), 2) AS quantity,
        round(sum(coalesce(reserved_quantity, 0)), 2) AS reserved_quantity
    FROM members
    WHERE member IS NOT NULL OR dimension <> 'lot'
    GROUP BY dimension, member
)
SELECT
    dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY quantity DESC, member NULLS LAST)::INT AS position,
    * EXCLUDE (dimension)
FROM totals
QUALIFY position <= if(dimension = 'lot', 9, 10)
