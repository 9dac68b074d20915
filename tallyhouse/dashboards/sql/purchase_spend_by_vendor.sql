SELECT
    partner_id,
    sum(coalesce(price_subtotal, 0))::DECIMAL(26, 2) AS untaxed_total,
    row_number() OVER (ORDER BY untaxed_total DESC, partner_id NULLS LAST) AS position
FROM report_line
WHERE model = 'purchase'
GROUP BY partner_id
