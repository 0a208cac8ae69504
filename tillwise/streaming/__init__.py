"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job watches ``<source>/<table>.parquet`` for new files and writes its tables and checkpoint to ``target``. By
default it processes all available files and returns its result; rerunning with the same ``target`` resumes from the
checkpoint. There are no watermarks: late rows are always included, and results do not depend on batch boundaries.
"""
