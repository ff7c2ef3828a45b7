"""Sources and sinks: declared-schema readers, table writers and keyed upserts."""

from tidemark.sources.sinks import (
    checkpoint_root,
    cut_lineage,
    exists,
    latest_per_key,
    materialize,
    materialize_all,
    output_path,
    output_root,
    read_written,
    replace_partitions,
    stage,
    staging_path,
    upsert,
)
from tidemark.sources.tables import SCHEMAS, collapse_copies, read_source, read_table, table_path

__all__ = [
    "SCHEMAS",
    "collapse_copies",
    "checkpoint_root",
    "cut_lineage",
    "exists",
    "latest_per_key",
    "materialize",
    "materialize_all",
    "output_path",
    "output_root",
    "read_source",
    "read_table",
    "read_written",
    "stage",
    "staging_path",
    "replace_partitions",
    "table_path",
    "upsert",
]
