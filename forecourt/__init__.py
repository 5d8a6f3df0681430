"""forecourt: a Spark-native pipeline for service-station fuel prices.

It lands polled price and station feeds, resolves them into keyed tables,
cleans addresses, timestamps and numbers, and builds the latest-price,
daily-by-suburb and price-cycle marts, guarded by a declarative check suite
and exported as dashboard snapshots.  Every step is a DataFrame or
Structured Streaming job; see ``forecourt.jobs`` for the runnable entry
points.
"""

__version__ = "0.1.0"
