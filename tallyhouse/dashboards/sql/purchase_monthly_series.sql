SELECT
    date_trunc('month', doc_date)::DATE AS periode_bulan,
    sum(coalesce(price_subtotal, 0))::DECIMAL(26, 2) AS untaxed_total
FROM report_line
WHERE model = 'purchase' AND state NOT IN ('draft', 'sent', 'cancel') AND doc_date IS NOT NULL
GROUP BY ALL
