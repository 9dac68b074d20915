SELECT
    model,
    date_trunc('month', doc_date)::DATE AS periode_bulan,
    count(*) AS line_count,
    count(DISTINCT doc_name) AS documents,
    sum(coalesce(quantity, 0))::DECIMAL(26, 2) AS quantity,
    sum(coalesce(price_subtotal, 0))::DECIMAL(26, 2) AS price_subtotal,
    sum(coalesce(price_total, 0))::DECIMAL(26, 2) AS price_total,
    sum(coalesce(balance, 0))::DECIMAL(26, 2) AS balance
FROM report_line
GROUP BY ALL
