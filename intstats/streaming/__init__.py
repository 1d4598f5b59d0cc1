"""Structured Streaming jobs and incremental merges.

* ``messages``: deduplicated values, running and hourly summaries, watermarked hours.
* ``files``: per-file summaries kept current as segments arrive.
* ``snapshots``: publishing each micro-batch's result as a table version.
* ``upserts``: batch-by-batch idempotent merges into stored tables.
"""
