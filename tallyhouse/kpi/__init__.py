"""The five monthly KPIs, their goals and trends, and vendor reliability metrics."""
