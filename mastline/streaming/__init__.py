"""Streaming jobs that update results incrementally as data arrives.

Each job takes a source (a directory of incoming Parquet files or any streaming DataFrame) and a store
directory for its checkpoint and output tables. By default a job processes all available data and
returns the stored result; calling it again with the same store resumes from the checkpoint.
With ``Polling(poll_seconds=...)`` it runs continuously instead. Late samples are always accepted,
so no watermarks are used.
"""
