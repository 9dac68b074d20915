WITH changes AS (
    SELECT
        as_integer(product_id) AS id_produk,
        date_trunc('month', as_time(create_date))::DATE AS created_in,
        coalesce(as_number(quantity), 0) AS quantity,
        coalesce(as_number(value), 0) AS value
    FROM stock_valuation_layer
    WHERE id <> '' AND id_produk IS NOT NULL
)
SELECT
    id_produk,
    periode_bulan,
    count(*) FILTER (created_in = periode_bulan) AS layers,
    round(sum(quantity), 2) AS closing_qty,
    round(sum(value), 2) AS closing_value
FROM changes
JOIN reporting_months ON created_in <= periode_bulan
GROUP BY ALL
