SELECT
    as_integer(id) AS order_id,
    name,
    as_lenient_integer(partner_id) AS partner_id,
    as_lenient_integer(user_id) AS user_id,
    as_number(amount_untaxed) AS amount_untaxed,
    invoice_status,
    state
FROM sale_order
WHERE id <> '' AND as_time(date_order)::DATE BETWEEN '2025-10-03' AND '2025-12-31'
