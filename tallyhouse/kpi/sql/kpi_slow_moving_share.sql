SELECT
    periode_bulan,
    sum(nilai_stok) AS stock_value,
    sum(if(is_slow_moving_kpi = 1, nilai_stok, 0)) AS slow_value,
    slow_value / nullif(stock_value, 0) AS ratio,
    ratio <= 0.25 AS goal_met
FROM silver_stock_value
LEFT JOIN slow_moving_kpi USING (id_produk, periode_bulan)
GROUP BY periode_bulan
