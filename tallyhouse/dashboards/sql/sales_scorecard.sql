WITH periods AS (
    SELECT
        is_current,
        count(DISTINCT doc_name) FILTER (state = 'draft') + count(DISTINCT doc_name) FILTER (state = 'sent')
            AS quotations,
        count(DISTINCT doc_name) FILTER (state = 'sale') AS orders,
        coalesce(sum(price_subtotal) FILTER (state = 'sale'), 0)::DOUBLE AS revenue
    FROM compared_periods
    LEFT JOIN report_line ON model = 'sale' AND doc_date::DATE BETWEEN first_day AND final_day
    GROUP BY is_current
),
figures AS (
    SELECT
        is_current,
        unnest(['quotations', 'orders', 'revenue', 'average_order']) AS metric,
        unnest([quotations, orders, revenue, revenue / nullif(orders, 0)]) AS figure
    FROM periods
)
SELECT
    metric,
    max(figure) FILTER (is_current) AS current_value,
    max(figure) FILTER (NOT is_current) AS previous_value,
    (current_value - previous_value) / nullif(abs(previous_value), 0) AS change
FROM figures
GROUP BY metric
