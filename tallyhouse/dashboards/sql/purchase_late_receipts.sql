WITH late AS (
    SELECT
        as_integer(id) AS id_picking,
        name,
        as_time(date) AS picking_date,
        as_time(scheduled_date) AS scheduled_at,
        as_lenient_integer(partner_id) AS partner_id,
        as_lenient_integer(user_id) AS user_id
    FROM stock_picking
    WHERE id <> ''
        AND state IN ('assigned', 'waiting', 'confirmed')
        AND scheduled_at::DATE BETWEEN '2025-10-03' AND '2025-12-31'
        AND as_integer(picking_type_id) IN (
            SELECT id_tipe_picking FROM silver_stock_picking_type WHERE kode_tipe_picking = 'incoming'
        )
        AND (has_deadline_issue = 'True' OR least(as_time(date_deadline), scheduled_at) < TIMESTAMP '2025-12-31')
)
SELECT
    row_number() OVER (ORDER BY picking_date, id_picking, name, scheduled_at, partner_id, user_id)::INT AS position, *
FROM late
QUALIFY position <= 10
