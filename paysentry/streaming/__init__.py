"""Structured Streaming jobs.

Sinks are written in ``foreachBatch`` into one folder per micro-batch epoch
(overwritten if the epoch is replayed after a failure), and the query's
checkpoint records which epochs are done, so a restart neither loses nor
repeats rows.  Each job runs until its source is drained
(``availableNow``) unless a processing-time trigger is given.
"""
