"""Continuous ingestion with Structured Streaming.

Each ``start_*`` function starts or resumes a streaming query that passes micro-batches to a job.
Corrections and duplicates may arrive years apart, so no watermark could safely evict their state.
State is therefore kept in warehouse tables instead of the state store. There, hot keys are
pre-aggregated before the shuffle and each batch reads only the order periods or member buckets
that it references.

Results do not depend on batch order or boundaries, and replaying a batch after a restart is
idempotent.
"""
