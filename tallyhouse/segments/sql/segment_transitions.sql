SELECT
    this.cluster_id AS from_cluster,
    coalesce(later.cluster_id, -1) AS to_cluster,
    count(*) AS product_months,
    count(*) / sum(count(*)) OVER (PARTITION BY this.cluster_id) AS share
FROM segment_assign_fixed AS this
LEFT JOIN segment_assign_fixed AS later
    ON later.id_produk = this.id_produk AND later.periode_bulan = this.periode_bulan + INTERVAL 1 MONTH
WHERE this.periode_bulan < DATE '2025-12-01'
GROUP BY this.cluster_id, later.cluster_id
