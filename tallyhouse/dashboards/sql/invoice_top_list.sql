WITH invoices AS (
    SELECT
        doc_name,
        min(doc_date)::DATE AS invoice_date,
        min(partner_id) AS partner_id,
        min(user_id) AS user_id,
        min(payment_state) AS payment_state,
        sum(coalesce(price_subtotal, 0))::DECIMAL(26, 2) AS amount_untaxed,
        sum(coalesce(price_total, 0))::DECIMAL(26, 2) AS amount_total
    FROM invoiced_lines
    WHERE move_type = 'out_invoice' AND doc_date::DATE BETWEEN '2025-10-03' AND '2025-12-31'
    GROUP BY doc_name
)
SELECT row_number() OVER (ORDER BY amount_total DESC, doc_name)::INT AS position, *
FROM invoices
QUALIFY position <= 10
