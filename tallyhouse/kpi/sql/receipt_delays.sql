-- The exact values that the delay quantiles are estimated from.
SELECT
    date_trunc('month', po_date_planned)::DATE AS periode_bulan,
    list_sort(list(epoch(receipt_done_max - po_date_planned) / 86400)) AS delays
FROM silver_purchase_on_time
WHERE receipt_done_max IS NOT NULL
GROUP BY periode_bulan
