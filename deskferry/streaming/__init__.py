"""Streaming jobs that process export files as they arrive, until the cut-over.

Rows may arrive arbitrarily late and must still be processed, so no watermark could ever evict state from
Spark's state store. These jobs keep their state in keyed tables instead, where a micro-batch reads only
the ranges that it touches. Each batch reads only what earlier batches committed and writes its own rows
only if they are absent, so retrying a batch after a failure is idempotent.
"""
