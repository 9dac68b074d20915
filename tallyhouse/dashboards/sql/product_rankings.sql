WITH members AS (
    SELECT *, unnest(['product', 'category']) AS dimension, unnest([product_id::VARCHAR, category]) AS member
    FROM confirmed_sale_lines
    WHERE doc_date::DATE BETWEEN '2025-12-02' AND '2025-12-31'
),
totals AS (
    SELECT
        dimension,
        member,
        sum(coalesce(quantity, 0))::DECIMAL(26, 2) AS units,
        count(*) AS line_count,
        sum(coalesce(price_subtotal, 0))::DECIMAL(26, 2) AS revenue
    FROM members
    GROUP BY ALL
)
SELECT
    dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY revenue DESC, member NULLS LAST)::INT AS position,
    * EXCLUDE (dimension)
FROM totals
QUALIFY position <= 10
