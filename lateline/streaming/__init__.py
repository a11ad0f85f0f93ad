"""Structured Streaming jobs that update tables incrementally as polls and archives arrive.

Jobs handle arbitrarily late data and duplicate delivery, so none sets a watermark, and results do
not depend on arrival order, batch sizes or restarts. Spark's state store only holds state the size
of a job's result. Data that grows with the input is stored in Parquet, partitioned by day, and each
batch reads only the partitions for its own days. Commits are compacted as they accumulate, so the
cost per batch stays roughly constant however long a stream runs.
"""
