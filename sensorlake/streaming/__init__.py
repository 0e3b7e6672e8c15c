"""Structured Streaming jobs that keep a store's tables up to date.

Each job takes a streaming DataFrame and a store, and returns the started query. `every` sets the trigger interval;
without it, the query processes the available data and stops. On restart, it resumes from its checkpoint in the store.

The watermark is global across channels, so one device with clock skew would make other devices' readings late. Jobs
that must accept arbitrarily late data therefore keep their state in their table instead of Spark's state store.
"""
