SELECT
    date_trunc('month', po_date_planned)::DATE AS periode_bulan,
    count(*) AS deliveries,
    count(*) FILTER (receipt_done_max <= po_date_planned) AS on_time,
    on_time / deliveries AS ratio,
    ratio >= 0.9 AS goal_met
FROM silver_purchase_on_time
WHERE receipt_docs_count > 0
GROUP BY periode_bulan
