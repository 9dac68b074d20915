SELECT
    root_id,
    chain_size AS transfers,
    chain_size - count(DISTINCT id_picking) FILTER (lower(trim(status_picking, ' ')) IN ('done', 'cancel'))
        AS open_transfers,
    min(scheduled_at) FILTER (depth = 0) AS promised_at,
    max(done_at) AS last_done_at,
    CASE WHEN open_transfers = 0 THEN epoch(last_done_at - promised_at) / 86400 END AS days_late
FROM backorder_chain_roots
JOIN silver_stock_picking USING (id_picking)
WHERE chain_size > 1
GROUP BY root_id, chain_size
