"""Sources and sinks: raw feeds, JSON lines, staged CSV, JDBC tables and the Parquet store."""
