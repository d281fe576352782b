"""Incremental versions of the reports and ingest, on Structured Streaming.

Every job writes through ``foreachBatch`` into an output folder partitioned by batch id and
overwrites only its own batch's folder, so a batch replayed after a failure replaces its
earlier attempt: together with the query checkpoint (offsets and commits) each input row
counts exactly once across stops and restarts. Readers combine the per-batch outputs.
"""
