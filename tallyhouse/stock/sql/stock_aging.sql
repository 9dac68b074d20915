WITH versions AS (
    SELECT
        as_integer(id) AS id_valuation_layer,
        as_time_millis(write_date) AS updated_at,
        as_time_millis(create_date) AS created_at,
        as_number(layer.remaining_value) AS remaining_value,
        as_number(layer.remaining_qty) AS remaining_qty,
        as_integer(categ_id) AS id_kategori,
        as_text(product_id) AS product
    FROM stock_valuation_layer AS layer
),
latest AS (
    SELECT DISTINCT ON (id_valuation_layer) *, DATE '2025-12-31' - created_at::DATE AS age
    FROM versions
    WHERE id_valuation_layer IS NOT NULL AND (updated_at IS NULL OR updated_at < '2026-01-01')
    ORDER BY
        updated_at DESC NULLS LAST,
        created_at DESC NULLS LAST,
        remaining_value DESC NULLS LAST,
        remaining_qty DESC NULLS LAST,
        id_kategori DESC NULLS LAST,
        product DESC NULLS LAST
),
bands AS (
    SELECT
        id_kategori,
        CASE WHEN age < 30 THEN 0 WHEN age < 90 THEN 30 WHEN age < 180 THEN 90 WHEN age < 365 THEN 180 ELSE 365 END
            AS min_age_days,
        count(*) AS layers,
        round(sum(remaining_qty), 2) AS quantity,
        round(coalesce(sum(remaining_value), 0), 2) AS value
    FROM latest
    WHERE remaining_qty > 0 AND age >= 0 AND product IS NOT NULL
    GROUP BY ALL
)
SELECT *, value / nullif(sum(value) OVER (PARTITION BY id_kategori), 0) AS share
FROM bands
