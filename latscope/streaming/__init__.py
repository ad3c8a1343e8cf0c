"""Structured Streaming versions of the roll-ups, reports and checks.

Each job is a ``foreachBatch`` function over a stream of rows (requests in
arrival order, or metrics-service responses).  A batch is first stored once
(copies already seen in earlier batches are dropped), then the buckets it
touches are recomputed exactly from the stored rows and written as a new
version; the current table is the latest version of every key.  Writes are
keyed by batch id, so a batch replayed after a restart replaces its own
output instead of doubling it, and the streaming checkpoint records which
batches are done.
"""
