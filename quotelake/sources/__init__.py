"""Table sources and sinks: declared schemas, Parquet folders, control records and databases."""
