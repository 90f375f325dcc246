"""Structured Streaming jobs that update tables incrementally.

A job takes streaming DataFrames and ``out``, the folder for its table and checkpoint, and returns the running
query. When restarted with the same folder, it resumes from the checkpoint with exactly-once semantics. Jobs also take:

``every``
    The trigger interval, such as "1 minute". If omitted, the job processes all available data and stops.
``state_partitions``
    The number of state partitions for a stateful job; defaults to the session's shuffle partitions.
    Spark cannot adapt this number to the data, and it is fixed after the first run.
"""
