WITH sale_lines AS (
    SELECT
        *,
        country IN ('Arvenia', 'Belmoor', 'Île Varne') AS in_market,
        category IN ('Desks', 'Chairs', 'Cabinets', 'Café sets') AS in_range,
        CASE
            WHEN doc_date::DATE BETWEEN '2025-07-03' AND '2025-09-30' THEN true
            WHEN doc_date::DATE BETWEEN '2025-04-04' AND '2025-07-02' THEN false
        END AS is_current
    FROM report_line
    WHERE model = 'sale'
),
chosen AS (SELECT * FROM sale_lines WHERE in_market AND in_range),
confirmed AS (SELECT * FROM chosen WHERE is_current AND state NOT IN ('draft', 'sent', 'cancel')),
periods AS (
    SELECT
        is_current,
        count(DISTINCT (doc_name, state)) FILTER (state IN ('draft', 'sent')) AS quotations,
        count(DISTINCT doc_name) FILTER (state = 'sale') AS orders,
        coalesce(sum(price_subtotal) FILTER (state = 'sale'), 0)::DOUBLE AS revenue
    FROM (VALUES (true), (false)) AS compared (is_current)
    LEFT JOIN chosen USING (is_current)
    GROUP BY is_current
),
cards AS (
    SELECT
        is_current,
        unnest(['quotations', 'orders', 'revenue', 'average_order']) AS member,
        unnest([quotations, orders, revenue, revenue / nullif(orders, 0)]) AS figure
    FROM periods
),
members AS (
    SELECT
        *,
        unnest(['category', 'customer', 'country', 'product', 'team', 'salesperson', 'source', 'medium']) AS widget,
        unnest([category, partner_id::VARCHAR, country, product_id::VARCHAR, team, user_id::VARCHAR, utm_source,
            utm_medium]) AS member
    FROM confirmed
),
totals AS (
    SELECT widget, member, sum(coalesce(price_subtotal, 0))::DOUBLE AS revenue, count(DISTINCT doc_name) AS orders
    FROM members
    WHERE member IS NOT NULL
    GROUP BY ALL
),
listed AS (
    SELECT
        CASE WHEN state IN ('draft', 'sent') THEN 'top_quotations' ELSE 'top_orders' END AS widget,
        CASE WHEN state NOT IN ('draft', 'sent') THEN invoice_status END AS invoicing,
        as_integer(id) AS order_id,
        name,
        as_number(amount_untaxed) AS amount
    FROM sale_order
    WHERE id <> ''
        AND state NOT IN ('', 'cancel')
        AND as_time(date_order)::DATE BETWEEN '2025-07-03' AND '2025-09-30'
        AND name IN (SELECT doc_name FROM sale_lines WHERE in_market AND doc_name <> '')
        AND name IN (SELECT doc_name FROM sale_lines WHERE in_range)
)
SELECT
    'scorecard' AS widget,
    NULL::INT AS position,
    member,
    max(figure) FILTER (is_current) AS value,
    max(figure) FILTER (NOT is_current) AS previous_value,
    NULL::BIGINT AS orders
FROM cards
GROUP BY member
UNION ALL
SELECT 'series', NULL, strftime(doc_date, '%Y-%m-01') AS first_day, sum(coalesce(price_subtotal, 0))::DOUBLE, NULL, NULL
FROM confirmed
GROUP BY first_day
UNION ALL
SELECT widget, row_number() OVER (PARTITION BY widget ORDER BY revenue DESC, member)::INT AS place, member, revenue, NULL, orders
FROM totals
QUALIFY place <= 10
UNION ALL
SELECT
    widget,
    row_number() OVER (PARTITION BY widget ORDER BY amount DESC NULLS LAST, invoicing, order_id, name)::INT AS place,
    name,
    amount,
    NULL,
    NULL
FROM listed
QUALIFY place <= 10
