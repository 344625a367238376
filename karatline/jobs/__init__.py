"""Batch jobs that write tables. Jobs that modify a table are safe to retry after a failure.

A job's companion `query_<name>(spark, folder)` function runs it on a dataset directory,
writes to a new scratch directory, and reads the output back.
"""
