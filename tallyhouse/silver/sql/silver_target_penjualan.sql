SELECT as_day(month) AS periode_bulan, as_number(target_sales) AS target_penjualan
FROM plan_sheet
WHERE sheet = 'target_penjualan' AND month <> ''
