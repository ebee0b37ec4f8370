"""Structured Streaming jobs that update tables incrementally as files arrive.

Events can arrive days late and must not be dropped, so a watermark could never evict state. These
jobs therefore keep state in Parquet tables partitioned by event time or key instead of in the state
store: a micro-batch rewrites only the affected partitions, and AQE can handle skewed keys. Every
write is tagged with the batch id, which makes retries idempotent.
"""
