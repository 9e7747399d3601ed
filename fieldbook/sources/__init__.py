"""Sources and sinks: Parquet tables, tab-separated exports, report files."""
