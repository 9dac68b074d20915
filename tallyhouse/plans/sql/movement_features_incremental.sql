SELECT
    *,
    periode_bulan IN (
        SELECT periode_bulan FROM done_move_lines JOIN delivery_paths USING (move_id) WHERE created_at >= '2025-10-01'
    ) AS refreshed
FROM silver_fitur_movement_bulanan
