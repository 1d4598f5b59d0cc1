"""DataFrame -> DataFrame building blocks.

* ``aggregates``: exact global, grouped, per-block and merged summaries.
* ``segments``: file contents rebuilt from dirty byte segments, lengths, coverage.
* ``ranges``: byte-range requests as bucketed joins and multi-level summaries.
* ``readings`` / ``messages``: current values, deduplication and quarantine.
* ``latest``: one row per key by an ordering, as a partial-aggregating aggregate.
* ``offsets``: running offsets within groups over range partitions.
* ``generate``: reproducible uniform unsigned 32-bit values.
"""
