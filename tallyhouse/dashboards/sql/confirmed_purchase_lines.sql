SELECT * FROM report_line WHERE model = 'purchase' AND state IN ('purchase', 'done')
