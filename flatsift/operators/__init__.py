"""Cleaning rules implemented as DataFrame transformations, with no table reads or writes.

Building a column expression takes many JVM calls, and streaming jobs rebuild theirs for every micro-batch.
Larger expressions are therefore cached, which is safe because they are immutable and hold no data.
"""
