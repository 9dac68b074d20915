SELECT * FROM kpi_overview
