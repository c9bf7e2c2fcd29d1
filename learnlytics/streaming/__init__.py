"""Structured Streaming jobs over the event topics.

Every job is a DataFrame transform that accepts a batch or a streaming
DataFrame; the batch result over a whole feed is what the stream must end
with.  Running state lives in Spark's state store inside the query's
checkpoint, and sinks write folders keyed by batch id, so a replayed batch
rewrites its own output instead of adding to totals twice.
"""
