"""Generic, skew-tolerant DataFrame operators with no ERP-specific logic."""
