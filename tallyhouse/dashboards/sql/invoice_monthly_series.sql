SELECT date_trunc('month', doc_date)::DATE AS periode_bulan, sum(coalesce(price_subtotal, 0))::DECIMAL(26, 2) AS revenue
FROM invoiced_lines
WHERE doc_date IS NOT NULL
GROUP BY ALL
