WITH versions AS (
    SELECT 'sale' AS model, id, name, amount_untaxed, write_date FROM sale_order
    UNION ALL
    SELECT 'purchase', id, name, amount_untaxed, write_date FROM purchase_order
),
latest_orders AS (
    SELECT model, as_text(name) AS doc_name, as_number(amount_untaxed) AS order_amount
    FROM versions
    WHERE id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY model, coalesce(as_integer(id)::VARCHAR, id)
        ORDER BY as_time(write_date) DESC NULLS LAST, order_amount DESC NULLS LAST, doc_name DESC NULLS LAST
    ) = 1
),
latest AS (
    SELECT model, doc_name, count(*) AS orders, sum(order_amount) AS order_amount
    FROM latest_orders
    WHERE doc_name IS NOT NULL
    GROUP BY model, doc_name
),
line_totals AS (
    SELECT model, doc_name, coalesce(sum(price_subtotal), 0)::DOUBLE AS lines_amount
    FROM report_line
    WHERE model IN ('sale', 'purchase')
    GROUP BY ALL
)
SELECT
    model,
    doc_name,
    CASE
        WHEN latest.model IS NULL THEN 'no_order'
        WHEN orders > 1 THEN 'shared_name'
        WHEN line_totals.model IS NULL THEN 'no_lines'
        WHEN order_amount IS NULL THEN 'unreadable_amount'
        WHEN abs(order_amount - lines_amount) > 0.005 THEN 'amounts_differ'
    END AS problem,
    order_amount,
    lines_amount
FROM latest
FULL JOIN line_totals USING (model, doc_name)
WHERE problem IS NOT NULL
