SELECT
    as_day(month) AS periode_bulan,
    if(sheet = 'target_penjualan', as_number(target_sales), as_number(budget)) AS value,
    sheet AS metric
FROM plan_sheet
WHERE sheet IN ('target_penjualan', 'alokasi_anggaran') AND month <> ''
