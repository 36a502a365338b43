"""Sources and sinks: shared folders, Parquet tables, databases, topics, feeds and schedule files."""
