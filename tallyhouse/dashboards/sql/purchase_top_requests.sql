SELECT
    row_number() OVER (
        ORDER BY amount_untaxed DESC NULLS LAST, order_id, name, partner_id, user_id, create_date
    )::INT AS position,
    * EXCLUDE (date_approve, origin, state)
FROM recent_purchase_orders
WHERE state IN ('draft', 'sent', 'to approve')
QUALIFY position <= 10
