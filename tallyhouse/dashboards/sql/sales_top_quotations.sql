SELECT
    row_number() OVER (ORDER BY amount_untaxed DESC NULLS LAST, order_id, name, partner_id, user_id)::INT AS position,
    * EXCLUDE (invoice_status, state)
FROM recent_sale_orders
WHERE state IN ('draft', 'sent')
QUALIFY position <= 10
