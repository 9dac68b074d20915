SELECT
    as_integer(purchase.id) AS id_purchase,
    as_text(purchase.name) AS nomor_po,
    as_integer(purchase.partner_id) AS id_vendor,
    as_text(purchase.state) AS status_po,
    as_time(date_order) AS po_date_order,
    as_time(date_planned) AS po_date_planned,
    min(as_time(scheduled_date)) AS receipt_scheduled_min,
    max(as_time(date_done)) AS receipt_done_max,
    count(as_text(receipt.id)) AS receipt_docs_count
FROM purchase_order AS purchase
LEFT JOIN stock_picking AS receipt ON receipt.origin = as_text(purchase.name)
WHERE purchase.id <> '' AND po_date_order IS NOT NULL AND po_date_planned IS NOT NULL
GROUP BY ALL
