SELECT
    as_integer(product_id) AS product_id,
    as_integer(location_id) AS location_id,
    as_lenient_integer(lot_id) AS lot_id,
    as_number(quantity) AS quantity,
    as_number(reserved_quantity) AS reserved_quantity
FROM stock_quant AS quant
WHERE id <> '' AND location_usage = 'internal' AND as_number(quant.quantity) IS NOT NULL
