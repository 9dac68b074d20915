WITH locations AS (
    SELECT location_id AS id_lokasi, round(sum(quantity), 2) AS quantity FROM internal_stock GROUP BY location_id
)
SELECT
    *,
    quantity / nullif(round(sum(quantity) OVER (), 2), 0) AS share,
    row_number() OVER (ORDER BY quantity DESC, id_lokasi NULLS LAST)::INT AS position
FROM locations
