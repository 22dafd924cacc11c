"""Landing tables, log scans and table sinks."""

from sensorspark.sources.csv_logs import read_csv_logs, with_source_file
from sensorspark.sources.landing import current_rows, latest_uploads
from sensorspark.sources.sinks import Workspace, overwrite_partitions, write_table
from sensorspark.sources.tables import read_landing
from sensorspark.sources.text_logs import classify_lines, parse_fields

__all__ = [
    "Workspace",
    "classify_lines",
    "current_rows",
    "latest_uploads",
    "overwrite_partitions",
    "parse_fields",
    "read_csv_logs",
    "read_landing",
    "with_source_file",
    "write_table",
]
