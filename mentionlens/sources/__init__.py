"""Sources and sinks: Parquet and CSV tables, incremental loads and retention."""
