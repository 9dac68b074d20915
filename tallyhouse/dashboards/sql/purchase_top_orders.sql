SELECT
    row_number() OVER (
        ORDER BY amount_untaxed DESC NULLS LAST, order_id, name, partner_id, user_id, date_approve, origin
    )::INT AS position,
    * EXCLUDE (create_date, state)
FROM recent_purchase_orders
WHERE state IN ('purchase', 'done')
QUALIFY position <= 40
