SELECT
    row_number() OVER (
        ORDER BY amount_untaxed DESC NULLS LAST, invoice_status, order_id, name, partner_id, user_id
    )::INT AS position,
    * EXCLUDE (state)
FROM recent_sale_orders
WHERE state NOT IN ('', 'draft', 'sent', 'cancel')
QUALIFY position <= 10
