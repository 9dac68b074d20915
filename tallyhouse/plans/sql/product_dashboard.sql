WITH chosen AS (
    SELECT *, unnest(['product', 'category']) AS dimension, unnest([product_id::VARCHAR, category]) AS member
    FROM confirmed_sale_lines
    WHERE doc_date::DATE BETWEEN '2025-09-01' AND '2025-09-30' AND category IN ('Desks', 'Chairs', 'Lamps', 'Café sets')
),
totals AS (
    SELECT
        dimension,
        member,
        sum(coalesce(quantity, 0))::DECIMAL(26, 2) AS units,
        count(*) AS line_count,
        sum(coalesce(price_subtotal, 0))::DECIMAL(26, 2) AS revenue
    FROM chosen
    GROUP BY ALL
),
ranked AS (
    SELECT row_number() OVER (PARTITION BY dimension ORDER BY revenue DESC, member NULLS LAST) AS position, * FROM totals
),
widgets AS (
    SELECT dimension AS widget, * FROM ranked WHERE position <= 10
    UNION ALL
    SELECT CASE dimension WHEN 'product' THEN 'best_seller' ELSE 'best_category' END, * FROM ranked WHERE position = 1
    UNION ALL
    SELECT 'revenue_bars', row_number() OVER (ORDER BY revenue DESC, member::BIGINT NULLS LAST), *
    FROM totals WHERE dimension = 'product'
    UNION ALL
    SELECT 'units_bars', row_number() OVER (ORDER BY units DESC, member::BIGINT NULLS LAST), *
    FROM totals WHERE dimension = 'product'
)
SELECT
    widget,
    position,
    member,
    CASE dimension WHEN 'product' THEN product_name ELSE member END AS label,
    units,
    line_count,
    revenue
FROM widgets
LEFT JOIN product_catalog ON member = id_produk::VARCHAR
