SELECT * FROM report_line WHERE model = 'sale' AND state NOT IN ('draft', 'sent', 'cancel')
