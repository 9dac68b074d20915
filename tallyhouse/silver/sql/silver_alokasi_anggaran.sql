SELECT as_day(month) AS periode_bulan, as_number(budget) AS jumlah_anggaran
FROM plan_sheet
WHERE sheet = 'alokasi_anggaran' AND month <> ''
