SELECT
    periode_bulan,
    sum(greatest(closing_value, 0)) AS stock_value,
    sum(greatest(closing_value, 0) * coalesce(is_slow_moving_kpi, 1)) AS slow_value,
    slow_value / nullif(stock_value, 0) AS ratio,
    ratio <= 0.25 AS goal_met
FROM inventory_value_month_end
LEFT JOIN slow_moving_dense USING (id_produk, periode_bulan)
GROUP BY periode_bulan
