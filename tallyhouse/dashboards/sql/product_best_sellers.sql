WITH members AS (
    SELECT *, unnest(['product', 'category']) AS dimension, unnest([product_id::VARCHAR, category]) AS member
    FROM confirmed_sale_lines
),
totals AS (
    SELECT
        date_trunc('month', doc_date)::DATE AS periode_bulan,
        dimension,
        member,
        sum(coalesce(quantity, 0))::DECIMAL(26, 2) AS units,
        sum(coalesce(price_subtotal, 0))::DECIMAL(26, 2) AS revenue
    FROM members
    WHERE doc_date IS NOT NULL AND member IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT ON (periode_bulan, dimension) *
FROM totals
ORDER BY revenue DESC, member
