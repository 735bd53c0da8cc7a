"""Data sources and sinks: Parquet tables, Git mirrors, databases and file feeds."""
