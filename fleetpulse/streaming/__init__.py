"""Structured Streaming jobs.

Device readings can arrive days or months late and must still be included in results, so no
watermark could safely evict Spark's state. These jobs therefore keep their state in
date-partitioned tables and load only the dates that a micro-batch affects. See `live` for the
watermarked variant, for consumers that prefer low latency to completeness.
"""
