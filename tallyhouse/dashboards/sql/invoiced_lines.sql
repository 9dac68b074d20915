SELECT *
FROM report_line
WHERE model = 'invoice' AND move_type IN ('out_invoice', 'out_refund') AND state NOT IN ('draft', 'cancel')
