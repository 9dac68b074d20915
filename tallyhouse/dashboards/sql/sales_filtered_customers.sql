WITH customers AS (
    SELECT partner_id, count(DISTINCT doc_name) AS orders, sum(coalesce(price_subtotal, 0))::DECIMAL(26, 2) AS revenue
    FROM confirmed_sale_lines
    WHERE country IN ('Arvenia', 'Belmoor', 'Île Varne')
        AND category IN ('Desks', 'Chairs', 'Cabinets', 'Café sets')
        AND partner_id IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY revenue DESC, partner_id)::INT AS position, *
FROM customers
QUALIFY position <= 10
