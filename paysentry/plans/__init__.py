"""End-to-end jobs: each reads a folder of stored tables and runs one task.

Every job takes ``(spark, tables_dir, ...)`` and returns a DataFrame.  Jobs
that must store results take an ``out_dir`` (default: a fresh folder under
the session's shared checkpoint folder), write there, and return a scan of
what they wrote, which also cuts the lineage for callers.
"""
