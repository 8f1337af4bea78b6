"""Incremental loads implemented as Structured Streaming jobs over incoming files.

Versions are ordered by ``row_version`` rather than event time and may arrive months late, so no job uses a
watermark. State is stored in keyed tables that other jobs can also read, and all processing stays in the JVM.
"""
