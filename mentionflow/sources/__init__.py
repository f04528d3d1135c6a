"""Readers and writers: Parquet tables with declared schemas, JDBC range scans, sinks."""
