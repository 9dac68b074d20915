"""The silver layer: typed tables with Indonesian business column names."""
