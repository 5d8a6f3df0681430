"""Structured Streaming jobs over the landed response folder: ingest into
the price and station tables, a continuously maintained latest price, and
hourly update counts.  All use checkpointed queries without watermarks, so
late rows are never dropped."""
