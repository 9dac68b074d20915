SELECT as_integer(id) AS order_id, name, as_time(date_order) AS date_order, as_number(amount_untaxed) AS amount_untaxed
FROM sale_order
WHERE id <> ''
    AND name <> ''
    AND state NOT IN ('', 'draft', 'sent', 'cancel')
    AND name IN (SELECT doc_name FROM report_line WHERE model = 'sale' AND category IN ('Desks', 'Lamps'))
