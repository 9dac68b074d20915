WITH periods AS (
    SELECT
        is_current,
        coalesce(sum(price_subtotal), 0)::DOUBLE AS amount,
        coalesce(sum(quantity), 0)::DOUBLE AS units,
        count(DISTINCT doc_name) AS orders,
        count(id) AS line_count,
        avg(epoch(date_planned - doc_date)) / 86400 AS to_receive,
        avg(epoch(date_approve - doc_date)) / 86400 AS to_confirm
    FROM compared_periods
    LEFT JOIN confirmed_purchase_lines ON doc_date::DATE BETWEEN first_day AND final_day
    GROUP BY is_current
),
figures AS (
    SELECT
        is_current,
        unnest(['amount', 'quantity', 'orders', 'lines', 'average_order', 'days_to_receive', 'days_to_confirm'])
            AS metric,
        unnest([amount, units, orders, line_count, amount / nullif(orders, 0),
            sign(to_receive) * ceil(abs(to_receive)), sign(to_confirm) * ceil(abs(to_confirm))]) AS figure
    FROM periods
)
SELECT
    metric,
    max(figure) FILTER (is_current) AS current_value,
    max(figure) FILTER (NOT is_current) AS previous_value,
    (current_value - previous_value) / nullif(abs(previous_value), 0) AS change,
    CASE WHEN metric LIKE 'days%' THEN current_value::BIGINT || ' days' END AS label
FROM figures
GROUP BY metric
