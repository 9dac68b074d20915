WITH cells AS (
    SELECT 'sale_order' AS table_name, id, date_order FROM sale_order
    UNION ALL BY NAME SELECT 'purchase_order' AS table_name, id, date_order FROM purchase_order
    UNION ALL BY NAME SELECT 'stock_quant' AS table_name, id, quantity FROM stock_quant
    UNION ALL BY NAME SELECT 'stock_picking' AS table_name, id FROM stock_picking
    UNION ALL BY NAME SELECT 'stock_move' AS table_name, id FROM stock_move
    UNION ALL BY NAME SELECT 'stock_move_line' AS table_name, id FROM stock_move_line
    UNION ALL BY NAME
    SELECT 'stock_valuation_layer' AS table_name, id, product_id, remaining_value FROM stock_valuation_layer
),
faults AS (
    SELECT
        table_name,
        id,
        CASE
            WHEN as_text(id) IS NULL THEN ['missing_id', id]
            WHEN table_name LIKE '%order' AND as_time(date_order) IS NULL THEN ['bad_date_order', date_order]
            WHEN table_name LIKE '%quant' AND as_number(quantity) IS NULL THEN ['bad_quantity', quantity]
            WHEN table_name LIKE '%layer' AND as_text(product_id) IS NULL THEN ['missing_product_id', product_id]
            WHEN table_name LIKE '%layer' AND as_number(remaining_value) IS NULL
                THEN ['bad_remaining_value', remaining_value]
        END AS fault
    FROM cells
)
SELECT table_name, id AS raw_id, fault[1] AS reason, fault[2] AS raw_value
FROM faults
WHERE fault IS NOT NULL
