"""Structured Streaming jobs: deduplicated export ingestion, a restartable clean-table ingest,
a change-feed applier with late-event handling and hourly event counts.

Every job keeps its progress in a checkpoint location, so it can be stopped and restarted at any
point. Sinks written from ``foreachBatch`` write each micro-batch to a folder named by its batch
id with overwrite semantics, so a batch replayed after a failure replaces its own output instead
of adding it twice.
"""
