SELECT
    coalesce(month_name, 'all') AS period,
    count(*) AS line_count,
    count(DISTINCT doc_name) AS orders,
    count(DISTINCT partner_id) AS customers,
    count(DISTINCT product_id) AS products
FROM (SELECT *, strftime(doc_date, '%Y-%m') AS month_name FROM confirmed_sale_lines WHERE doc_date IS NOT NULL)
GROUP BY ROLLUP (month_name)
