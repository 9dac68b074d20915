"""Structured Streaming jobs that maintain the tables in the warehouse's live layer.

The ERP backdates documents by months, so no job uses a watermark and late data is never dropped.
Each job returns a configured ``DataStreamWriter``; the caller sets the trigger and starts the query.
"""
