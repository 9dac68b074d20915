WITH id_columns (table_name, column_name) AS (
    SELECT 'stock_picking', unnest(['id', 'picking_type_id', 'partner_id', 'company_id', 'location_id',
        'location_dest_id', 'sale_id', 'backorder_id', 'user_id'])
    UNION ALL
    SELECT 'stock_move', unnest(['id', 'picking_id', 'product_id', 'company_id', 'partner_id', 'location_id',
        'location_dest_id', 'picking_type_id', 'sale_line_id', 'purchase_line_id'])
    UNION ALL
    SELECT 'stock_move_line', unnest(['id', 'picking_id', 'move_id', 'product_id', 'company_id', 'location_id',
        'location_dest_id'])
    UNION ALL
    SELECT 'stock_valuation_layer', unnest(['id', 'product_id', 'company_id', 'categ_id', 'stock_move_id',
        'account_move_id'])
),
ids AS (
    SELECT 'stock_picking' AS table_name, coalesce(COLUMNS('(^|_)id$'), '') FROM stock_picking
    UNION ALL BY NAME SELECT 'stock_move' AS table_name, coalesce(COLUMNS('(^|_)id$'), '') FROM stock_move
    UNION ALL BY NAME SELECT 'stock_move_line' AS table_name, coalesce(COLUMNS('(^|_)id$'), '') FROM stock_move_line
    UNION ALL BY NAME
    SELECT 'stock_valuation_layer' AS table_name, coalesce(COLUMNS('(^|_)id$'), '') FROM stock_valuation_layer
),
cells AS (
    SELECT
        table_name,
        column_name,
        CASE
            WHEN cell = '' THEN 'missing'
            WHEN as_integer(cell) IS NOT NULL THEN 'strict_ok'
            WHEN as_lenient_integer(cell) IS NOT NULL THEN 'recoverable'
            ELSE 'unreadable'
        END AS kind
    FROM (UNPIVOT ids ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell)
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (kind = 'missing') AS missing,
    count(*) FILTER (kind = 'strict_ok') AS strict_ok,
    count(*) FILTER (kind = 'recoverable') AS recoverable,
    count(*) FILTER (kind = 'unreadable') AS unreadable
FROM id_columns
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
