"""Streaming jobs that update tables incrementally as input files arrive.

Rows can arrive months late and must still be processed, so no job uses a watermark. Unbounded state
is persisted in tables rather than in executor state. This also lets each micro-batch use
pre-aggregation and hot-key splitting, like any batch job.
"""
