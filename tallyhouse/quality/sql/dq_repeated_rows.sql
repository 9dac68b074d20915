WITH whole_rows AS (
    SELECT 'sale_order' AS table_name, * FROM sale_order
    UNION ALL BY NAME SELECT 'purchase_order' AS table_name, * FROM purchase_order
    UNION ALL BY NAME SELECT 'stock_quant' AS table_name, * FROM stock_quant
    UNION ALL BY NAME SELECT 'stock_picking' AS table_name, * FROM stock_picking
    UNION ALL BY NAME SELECT 'stock_move' AS table_name, * FROM stock_move
    UNION ALL BY NAME SELECT 'stock_move_line' AS table_name, * FROM stock_move_line
    UNION ALL BY NAME SELECT 'stock_valuation_layer' AS table_name, * FROM stock_valuation_layer
),
versions AS (
    SELECT *, as_integer(id) AS record, count(*) AS copies FROM whole_rows GROUP BY ALL
),
audited AS (
    SELECT unnest(['sale_order', 'purchase_order', 'stock_quant', 'stock_picking', 'stock_move', 'stock_move_line',
        'stock_valuation_layer']) AS table_name
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    count(DISTINCT record) AS records,
    coalesce(sum(copies - 1) FILTER (record IS NOT NULL), 0)::BIGINT AS exact_copies,
    count(record) - records AS further_versions,
    row_count - records - exact_copies - further_versions AS without_id
FROM audited
LEFT JOIN versions USING (table_name)
GROUP BY table_name
