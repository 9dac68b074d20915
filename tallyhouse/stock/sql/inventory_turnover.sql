WITH changes AS (
    SELECT
        as_integer(categ_id) AS id_kategori,
        date_trunc('month', as_time(create_date))::DATE AS created_in,
        as_number(quantity) < 0 AS is_issue,
        coalesce(as_number(value), 0) AS value
    FROM stock_valuation_layer
    WHERE id <> '' AND as_integer(product_id) IS NOT NULL
)
SELECT
    id_kategori,
    periode_bulan,
    round(sum(if(created_in < periode_bulan, value, 0)), 2) AS opening_value,
    round(sum(if(created_in = periode_bulan AND is_issue, -value, 0)), 2) AS issued_value,
    round(sum(value), 2) AS closing_value,
    CASE WHEN opening_value + closing_value > 0 THEN 2 * issued_value / (opening_value + closing_value) END AS turnover
FROM changes
JOIN reporting_months ON created_in <= periode_bulan
GROUP BY id_kategori, periode_bulan
