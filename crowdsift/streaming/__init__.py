"""Streaming jobs.

Late requests are always included, so results do not depend on arrival order or batch size. A
watermark would drop those rows. Instead, most jobs store only the columns they need in a
time-partitioned table, recompute the groups affected by each micro-batch, and upsert the results.
Small batches are compacted incrementally, so memory use and batch duration do not grow over the
life of the stream. The streaming jobs reuse the batch operators.
"""
