"""Sources and sinks: Parquet tables, delimited extract files and written reports."""
