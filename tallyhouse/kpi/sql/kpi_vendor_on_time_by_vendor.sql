SELECT
    id_vendor,
    count(*) AS deliveries,
    count(*) FILTER (receipt_done_max <= po_date_planned) AS on_time,
    count(*) FILTER (receipt_done_max IS NULL) AS not_received,
    on_time / deliveries AS ratio,
    ratio >= 0.9 AS goal_met,
    avg(epoch(receipt_done_max - po_date_planned) / 86400) FILTER (receipt_done_max > po_date_planned) AS avg_days_late
FROM silver_purchase_on_time
WHERE receipt_docs_count > 0
GROUP BY id_vendor
