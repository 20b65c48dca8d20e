"""Readers and writers: the stored tables, Parquet stages, CSV exports and JSON lines."""
from reviewlens.sources.json import scan_json, sink_json
from reviewlens.sources.parquet import scan_parquet, sink_parquet
from reviewlens.sources.tables import read_table

__all__ = [
    "read_table",
    "scan_json",
    "scan_parquet",
    "sink_json",
    "sink_parquet",
]
