WITH members AS (
    SELECT
        *,
        unnest(['category', 'customer', 'country', 'product', 'team', 'salesperson', 'source', 'medium']) AS dimension,
        unnest([category, partner_id::VARCHAR, country, product_id::VARCHAR, team, user_id::VARCHAR, utm_source,
            utm_medium]) AS member
    FROM confirmed_sale_lines
    WHERE doc_date::DATE BETWEEN '2025-10-03' AND '2025-12-31'
),
totals AS (
    SELECT dimension, member, count(DISTINCT doc_name) AS orders,
        sum(coalesce(price_subtotal, 0))::DECIMAL(26, 2) AS revenue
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
