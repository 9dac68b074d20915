SELECT
    coalesce(sum(price_subtotal), 0)::DECIMAL(26, 2) AS invoiced,
    count(DISTINCT doc_name) AS invoices,
    invoiced::DOUBLE / nullif(invoices, 0) AS average_invoice,
    coalesce(sum(price_subtotal) FILTER (payment_state = 'not_paid'), 0)::DECIMAL(26, 2) AS unpaid
FROM invoiced_lines
WHERE doc_date::DATE BETWEEN '2025-10-03' AND '2025-12-31'
