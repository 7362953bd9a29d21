"""Sources and sinks: Parquet tables, literal rows, catalog tables and saved state."""
