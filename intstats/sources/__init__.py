"""Sources and sinks: the ``uint32be`` binary format and the Parquet input tables."""

from intstats.sources.binary import Uint32Source, register, sequence_files, write_empty_sequence
from intstats.sources.tables import load, table_path

__all__ = ["Uint32Source", "load", "register", "sequence_files", "table_path", "write_empty_sequence"]
