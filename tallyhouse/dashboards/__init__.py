"""Metrics for the sales, product, purchase, vendor, invoicing and inventory dashboards.

Most read ``report_line``, the ERP's typed analysis lines. Its amounts are decimals, so sums are exact.
"""
