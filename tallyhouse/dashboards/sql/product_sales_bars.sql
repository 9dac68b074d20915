SELECT
    product_id,
    sum(coalesce(price_subtotal, 0))::DECIMAL(26, 2) AS revenue,
    sum(coalesce(quantity, 0))::DECIMAL(26, 2) AS units,
    row_number() OVER (ORDER BY revenue DESC, product_id NULLS LAST) AS revenue_position,
    row_number() OVER (ORDER BY units DESC, product_id NULLS LAST) AS units_position
FROM confirmed_sale_lines
GROUP BY product_id
