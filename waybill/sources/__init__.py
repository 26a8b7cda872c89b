"""Data sources and sinks: input directories, Parquet stores and JDBC databases."""
