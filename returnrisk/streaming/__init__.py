"""Structured Streaming jobs over file sources.

Late data is never dropped: there are no watermarks, and state is retained indefinitely, by default
in RocksDB. Each job stores its checkpoints and tables in one directory and resumes from there.
"""
