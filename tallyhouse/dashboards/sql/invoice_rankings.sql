WITH members AS (
    SELECT
        *,
        unnest(['category', 'country', 'product', 'salesperson']) AS dimension,
        unnest([category, country, product_id::VARCHAR, user_id::VARCHAR]) AS member
    FROM invoiced_lines
    WHERE doc_date::DATE BETWEEN '2025-10-03' AND '2025-12-31'
),
totals AS (
    SELECT dimension, member, sum(coalesce(price_subtotal, 0))::DECIMAL(26, 2) AS revenue
    FROM members
    WHERE member IS NOT NULL
    GROUP BY ALL
)
SELECT
    dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY revenue DESC, member)::INT AS position,
    * EXCLUDE (dimension)
FROM totals
QUALIFY position <= 10
