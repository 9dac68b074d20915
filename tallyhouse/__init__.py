"""Tallyhouse: a Spark data warehouse for ERP sales, purchasing and inventory data."""
