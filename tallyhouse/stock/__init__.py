"""Stock analysis: slow movers, months of cover, month-end balances and backorder chains."""
