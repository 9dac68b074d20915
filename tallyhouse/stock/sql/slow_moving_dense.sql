WITH last_sales AS (
    SELECT id_produk, calendar.periode_bulan, max(moved_on) AS last_sale_date
    FROM outgoing_movement_lines AS sale
    JOIN reporting_months AS calendar ON sale.periode_bulan <= calendar.periode_bulan
    GROUP BY ALL
),
months AS (
    SELECT
        id_produk,
        periode_bulan,
        if(frekuensi_transaksi IS NULL, 0, total_qty_terjual_keluar) AS total_qty,
        last_sale_date,
        (last_day(periode_bulan) + 1 - last_sale_date)::INT AS days_since_sale,
        days_since_sale >= 30 AS stale,
        (total_qty < 10) IS TRUE AS scarce
    FROM last_sales
    LEFT JOIN silver_fitur_movement_bulanan USING (id_produk, periode_bulan)
)
SELECT
    * EXCLUDE (stale, scarce),
    (stale OR scarce)::INT AS is_slow_moving_kpi,
    CASE WHEN stale AND scarce THEN 'recency_and_qty' WHEN stale THEN 'recency' WHEN scarce THEN 'qty' ELSE 'none' END
        AS kpi_reason
FROM months
