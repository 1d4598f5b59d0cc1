"""Exact statistics over unsigned 32-bit integers on Spark.

Values travel as 4-byte big-endian records: in binary files, in raw file
segments, in bus messages, and in integer tables.  The package turns them
into DataFrames and computes exact sums, minima and maximums, globally, per
file, per block or per dataset, in batch and in Structured Streaming.

Sub-packages:

* ``functions``  -- column expressions (codec, exact summary aggregates).
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``sources``    -- the ``uint32be`` binary data source and sink, table loading.
* ``plans``      -- end-to-end batch jobs over the input tables.
* ``streaming``  -- Structured Streaming jobs and incremental merges.
"""

UINT32_MAX = 4294967295
EMPTY_MIN = 4294967296  # start value of a minimum over no records: 2^32
