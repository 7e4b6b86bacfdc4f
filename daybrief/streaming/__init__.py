"""Structured Streaming jobs whose results do not depend on micro-batch boundaries.

Deduplication, sliding windows and sessionization use Spark's state store, with watermark-based eviction.
The other jobs persist their state in a table, from which each batch reads only the affected dates: either
they accept arbitrarily late data, or the state store would need a many-to-many join on a hot key.
"""
