"""Load plans: full refresh, dashboard refresh, and incremental loads that rewrite only changed data."""
