"""Sources and sinks: raw extract readers, calendars and partitioned files."""

from creditmart.sources.calendar import in_calendar, month_list, month_spine
from creditmart.sources.files import (
    CSV_OPTIONS,
    new_lake_dir,
    read_csv_table,
    read_parquet_table,
    replace_partitions,
    replace_table,
    scratch_root,
)
from creditmart.sources.raw import read_raw, read_raw_csv, source_path

__all__ = [
    "CSV_OPTIONS", "in_calendar", "month_list", "month_spine", "new_lake_dir",
    "read_csv_table", "read_parquet_table", "read_raw", "read_raw_csv",
    "replace_partitions", "replace_table", "scratch_root", "source_path",
]
