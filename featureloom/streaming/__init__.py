"""Incrementally update tables and features with Structured Streaming.

Each function takes a stream and the directories of its target tables, and returns a
`DataStreamWriter`. The caller sets a checkpoint location and a trigger, then starts the query.
Read the results with `VersionedTable`, or with the table from `latest` that the function specifies.
Writes are idempotent: tables record their last committed batch and skip it if it is retried after a failure.
"""
