WITH measured AS (
    SELECT
        *,
        [
            z_frequency ^ 2 + z_total ^ 2 + z_mean ^ 2 + z_max ^ 2,
            (z_frequency - 3) ^ 2 + (z_total - 1) ^ 2 + (z_mean + 0.5) ^ 2 + (z_max + 0.5) ^ 2,
            (z_frequency + 0.5) ^ 2 + (z_total - 1) ^ 2 + (z_mean - 3) ^ 2 + (z_max - 3) ^ 2
        ] AS distances
    FROM segment_feature_scaling
)
SELECT
    id_produk,
    periode_bulan,
    list_position(distances, list_min(distances)) - 1 AS cluster_id,
    list_min(distances) AS distance_squared
FROM measured
