SELECT
    kpi_reason,
    is_slow_moving_kpi,
    count(*) AS product_months,
    count(DISTINCT id_produk) AS products,
    count(*) / (SELECT count(*) FROM slow_moving_kpi) AS share
FROM slow_moving_kpi
GROUP BY kpi_reason, is_slow_moving_kpi
