WITH RECURSIVE claims AS (
    SELECT as_integer(id) AS id_picking, as_lenient_integer(backorder_id) AS claimed
    FROM stock_picking
    WHERE id_picking IS NOT NULL
),
transfers AS (
    SELECT id_picking, min(claimed) FILTER (claimed IN (SELECT id_picking FROM claims)) AS parent
    FROM claims
    GROUP BY id_picking
),
descent AS (
    SELECT id_picking, id_picking AS root_id, 0 AS depth FROM transfers WHERE parent IS NULL
    UNION ALL
    SELECT transfers.id_picking, root_id, depth + 1 FROM descent JOIN transfers ON parent = descent.id_picking
),
chains AS (
    SELECT *, count(*) OVER (PARTITION BY root_id) AS chain_size FROM descent
)
SELECT id_picking, root_id, depth, chain_size
FROM transfers
LEFT JOIN chains USING (id_picking)
