WITH RECURSIVE months AS (
    SELECT this.*, earlier.ratio AS previous_ratio, earlier.goal_met AS previous_goal_met
    FROM kpi_overview AS this
    LEFT JOIN kpi_overview AS earlier
        ON earlier.kpi = this.kpi AND earlier.periode_bulan + INTERVAL 1 MONTH = this.periode_bulan
),
misses AS (
    SELECT kpi, periode_bulan, 1 AS streak FROM months WHERE NOT goal_met AND previous_goal_met IS NOT FALSE
    UNION ALL
    SELECT months.kpi, months.periode_bulan, streak + 1
    FROM misses
    JOIN months ON months.kpi = misses.kpi AND months.periode_bulan = misses.periode_bulan + INTERVAL 1 MONTH
    WHERE NOT goal_met
)
SELECT
    kpi,
    periode_bulan,
    ratio,
    goal_met,
    previous_ratio,
    round(ratio - previous_ratio, 9) AS change,
    coalesce(streak, 0) AS months_missed
FROM months
LEFT JOIN misses USING (kpi, periode_bulan)
