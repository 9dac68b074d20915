SELECT
    id::VARCHAR AS id,
    model,
    doc_name,
    coalesce(replace(strftime(doc_date, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), '') AS doc_date,
    state,
    coalesce(move_type, '') AS move_type,
    coalesce(payment_state, '') AS payment_state,
    coalesce(partner_id::VARCHAR, '') AS partner_id,
    coalesce(country, '') AS country,
    coalesce(user_id::VARCHAR, '') AS user_id,
    coalesce(team, '') AS team,
    coalesce(utm_source, '') AS utm_source,
    coalesce(utm_medium, '') AS utm_medium,
    coalesce(product_id::VARCHAR, '') AS product_id,
    coalesce(category, '') AS category,
    coalesce(quantity::VARCHAR, '') AS quantity,
    coalesce(price_subtotal::VARCHAR, '') AS price_subtotal,
    coalesce(price_total::VARCHAR, '') AS price_total,
    coalesce(replace(strftime(date_approve, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), '') AS date_approve,
    coalesce(replace(strftime(date_planned, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), '') AS date_planned,
    coalesce(account_type, '') AS account_type,
    coalesce(balance::VARCHAR, '') AS balance
FROM report_line
