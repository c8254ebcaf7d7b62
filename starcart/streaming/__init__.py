"""Structured Streaming jobs that incrementally update tables as files arrive.

Events can arrive arbitrarily late, so these jobs set no watermark and drop no rows. Unbounded
state is kept in partitioned tables rather than in executor memory: each micro-batch reads the
partitions it may affect, rewrites only the files with changed rows, and commits them atomically
with its batch ID.
"""
