"""Streaming jobs that incrementally update tables as files arrive.

Readings can arrive months late and must never be dropped, so no watermark could safely evict streaming state. State
is therefore kept in the target table itself: each micro-batch is aggregated independently and merged into only the
affected partitions.
"""
