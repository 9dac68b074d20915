SELECT true AS is_current, DATE '2025-10-03' AS first_day, DATE '2025-12-31' AS final_day
UNION ALL
SELECT false, DATE '2025-07-05', DATE '2025-10-02'
