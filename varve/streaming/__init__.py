"""Structured Streaming sinks for history tables.

Each function returns a `DataStreamWriter`; the caller sets the trigger and starts the query. The
sinks accept arbitrarily late data, so none uses a watermark. `state_dir` holds the stream's
checkpoint and state, and replaying a micro-batch after a crash is idempotent.
"""
