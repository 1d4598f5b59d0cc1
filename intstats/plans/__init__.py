"""End-to-end batch jobs over the input tables, one function ``(spark, tables_dir)`` each.

Modules group the jobs by the table they start from (``readings``, ``files``
for segments, ``messages``, ``summaries`` for stored partial summaries,
``generation`` for generation requests, ``binary_files`` for binary files on
storage).  Constants ending in ``_SQL`` state a job's result as DuckDB SQL
over the same tables, for testing.
"""
