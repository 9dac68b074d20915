WITH members AS (
    SELECT
        *,
        unnest(['country', 'vendor', 'category', 'product', 'buyer']) AS dimension,
        unnest([country, partner_id::VARCHAR, category, product_id::VARCHAR, user_id::VARCHAR]) AS member
    FROM confirmed_purchase_lines
    WHERE doc_date::DATE BETWEEN '2025-10-03' AND '2025-12-31'
),
totals AS (
    SELECT
        dimension,
        member,
        count(DISTINCT doc_name) AS orders,
        sum(coalesce(quantity, 0))::DECIMAL(26, 2) AS qty_ordered,
        sum(coalesce(price_subtotal, 0))::DECIMAL(26, 2) AS untaxed_total
    FROM members
    WHERE member IS NOT NULL OR dimension = 'vendor'
    GROUP BY ALL
)
SELECT
    dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY untaxed_total DESC, member NULLS LAST)::INT AS position,
    * EXCLUDE (dimension)
FROM totals
QUALIFY position <= 10
