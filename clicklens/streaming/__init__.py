"""Structured Streaming jobs that update tables incrementally as files arrive.

Rows can arrive hours or days late and must still be counted, so no job sets a watermark. Job state
is kept in Spark's state store, which should be RocksDB at scale, and each micro-batch appends only its
changes. Shuffle and write volume therefore scale with the batch size, regardless of the size of the history.
"""
