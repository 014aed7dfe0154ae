"""Batch jobs that read input paths and write tables. Rerunning a job overwrites its output."""
