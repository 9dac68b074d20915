SELECT 'sales_achievement' AS kpi, periode_bulan, ratio, 1.0::DOUBLE AS goal, goal_met FROM kpi_sales_achievement
UNION ALL
SELECT 'sales_conversion', periode_bulan, ratio, 0.7, goal_met FROM kpi_sales_conversion
UNION ALL
SELECT 'vendor_on_time', periode_bulan, ratio, 0.9, goal_met FROM kpi_vendor_on_time
UNION ALL
SELECT 'budget_adherence', periode_bulan, ratio, 0.9, goal_met FROM kpi_budget_adherence
UNION ALL
SELECT 'slow_moving_share', periode_bulan, ratio, 0.25, goal_met FROM kpi_slow_moving_share
